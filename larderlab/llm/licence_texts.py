"""Standard licence notice templates by family, and hard negatives for the classifier."""

from itertools import product

# Licence names and aliases, including SPDX identifiers.
LICENCE_NAMES = {
    "Apache": ("the Apache License", "the Apache Software License", "Apache-2.0"),
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License", "MIT"),
    "BSD": ("the BSD License", "a BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("the ISC License", "ISC"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "GPLv2", "GPLv3", "GPL"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL"),
    "GFDL": ("the GNU Free Documentation License", "GFDL"),
    "MPL": ("the Mozilla Public License", "MPL"),
    "EPL": ("the Eclipse Public License", "EPL"),
    "CC-BY": ("a Creative Commons Attribution License", "CC BY"),
    "CC-BY-SA": ("a Creative Commons Attribution-ShareAlike License", "CC BY-SA"),
    "CC-BY-ND": ("a Creative Commons Attribution-NoDerivatives License", "CC BY-ND"),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives License",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ),
    "public-domain": ("the Unlicense", "CC0"),
}

# Phrases that introduce the licence name in a notice.
NOTICE_PHRASES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "Under the terms of {}",
    "Governed by {}",
    "SPDX-License-Identifier: {}",
)

# Boilerplate notice text specific to each family.
LICENCE_EXCERPTS = {
    "Apache": (
        "You may not use this file except in compliance with the License. Apache License",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "Dedicated to the public domain",
        "This work is in the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file is strictly prohibited",
        "No part of this publication may be reproduced",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

# Common surrounding text that does not change a notice's family.
CONTEXT_TEMPLATES = (
    "{}.",
    "{} 4.0.",
    "{}, Version 2.0.",
    "This work is {}, version 3.",
    "This project is {}. See the LICENSE file for details.",
    "Copyright (c) 2020 the authors. {}.",
)

# Negative examples that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "The driving license was suspended under the terms of the ruling",
    "The pub is licensed under the local act",
    "The prisoner was released under the amnesty",
    "Food was distributed under the terms of the agreement",
    "The general public is free to use the library",
    "The Apache lived in the south-west",
    "The gnu is an antelope",
    "The lecture was given at MIT",
    "Er kommt mit der Bahn",
    "All seats are reserved, and human rights apply to all",
    "The House of Commons praised the creative work",
    "Send the file by mail, with a copy in cc",
    "A new version of this software is available",
    "This work is published under a pen name",
    "The domain is governed by a public foundation",
    "Licensed under the usual terms",
    "Released under a license of its own",
)


def templates() -> list[tuple[str, str]]:
    """Return all built-in notice templates as (family, text) pairs."""
    named = [
        (family, phrase.format(name))
        for family, names in LICENCE_NAMES.items()
        for phrase, name in product(NOTICE_PHRASES, names)
    ]
    return named + [
        (family, text) for family, texts in LICENCE_EXCERPTS.items() for text in texts
    ]
