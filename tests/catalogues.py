"""Small test catalogues. All products, labels and data quality issues are synthetic."""

import random
from datetime import datetime, timedelta, timezone

from larderlab.schemas import BRANDED_FOOD

NAN, INFINITY = float("nan"), float("inf")

ENERGY, PROTEIN, CARBOHYDRATE, FAT, SUGARS, FIBER, KILOJOULES, SECOND_PROTEIN, SALT = (
    range(1, 10)
)

NUTRIENTS = [
    {"id": KILOJOULES, "name": "Energy"},
    {"id": 0, "name": "energy"},
    {"id": ENERGY, "name": "Energy"},
    {"id": PROTEIN, "name": "Protein"},
    {"id": CARBOHYDRATE, "name": "Carbohydrate, by difference"},
    {"id": FAT, "name": "Total lipid (fat)"},
    {"id": SUGARS, "name": "Total Sugars"},
    {"id": FIBER, "name": "Fiber, total dietary"},
    {"id": SECOND_PROTEIN, "name": "Protein"},
    {"id": SALT, "name": "Salt", "nutrient_nbr": NAN},
]

CATEGORY_CODES = {
    "": 0,
    "Cheese": 1,
    "Äpfel": 2,
    "Ham": 3,
    "Candy": 4,
    "Cereal": 5,
    "Soda": 7,
    "Odd": 9,
}

BASE_TIMESTAMP = datetime(2024, 5, 1, tzinfo=timezone.utc)


def make_product(fdc_id, category, **overrides):
    defaults = dict.fromkeys(BRANDED_FOOD.names, "") | {"serving_size": 30.0}
    return defaults | {"fdc_id": fdc_id, "branded_food_category": category} | overrides


def make_revision(
    revision_id,
    measurement_id,
    fdc_id,
    nutrient_id,
    amount,
    hour=0,
    delay=0,
    gone=False,
):
    revised_at = BASE_TIMESTAMP + timedelta(hours=hour)
    return {
        "revision_id": revision_id,
        "id": measurement_id,
        "fdc_id": fdc_id,
        "nutrient_id": nutrient_id,
        "amount": amount,
        "withdrawn": gone,
        "revised_at": revised_at,
        "received_at": revised_at + timedelta(hours=delay),
    }


def make_input_tables(products, readings, other_type=()):
    """Build input tables from products and (fdc_id, nutrient_id, amount) readings (IDs from 1)."""
    return {
        "branded_food": products,
        "food": [
            {
                "fdc_id": row["fdc_id"],
                "data_type": "other" if row["fdc_id"] in other_type else "branded_food",
                "description": f"Food {row['fdc_id']}",
                "publication_date": "2020-01-01",
            }
            for row in products
        ],
        "food_nutrient": [
            {
                "id": measurement_id,
                "fdc_id": fdc_id,
                "nutrient_id": nutrient_id,
                "amount": amount,
            }
            for measurement_id, (fdc_id, nutrient_id, amount) in enumerate(
                readings, start=1
            )
        ],
        "nutrient": NUTRIENTS,
        "category_map": [
            {"categories": name, "category_groups_num": code, "list_position": position}
            for position, (name, code) in enumerate(CATEGORY_CODES.items(), start=1)
        ],
    }


def ten_products():
    """Build one product per curation rule. Median calories are 390 before filtering, 400 after."""
    amounts = {
        (1, "Cheese"): {
            ENERGY: [390, 410],
            KILOJOULES: [1670],
            PROTEIN: [25],
            CARBOHYDRATE: [2],
        },
        (2, "Soda"): {ENERGY: [40], CARBOHYDRATE: [8], SUGARS: [10]},
        (3, "Cereal"): {
            ENERGY: [380],
            PROTEIN: [10, None],
            CARBOHYDRATE: [70],
            FIBER: [9],
        },
        (4, "Candy"): {ENERGY: [2000]},
        (5, "Candy"): {KILOJOULES: [900]},
        (6, ""): {ENERGY: [100]},
        (7, "Candy"): {ENERGY: [1000], CARBOHYDRATE: [100], SUGARS: [100]},
        (8, "Cereal"): {ENERGY: [350], PROTEIN: [101]},
        (9, "Cereal"): {ENERGY: [300, None]},
        (10, "Cereal"): {
            ENERGY: [500],
            CARBOHYDRATE: [3],
            FAT: [-4],
            SUGARS: [2],
            FIBER: [12],
        },
    }
    readings = [
        (fdc_id, nutrient_id, amount)
        for (fdc_id, _), amounts_by_nutrient in amounts.items()
        for nutrient_id, values in amounts_by_nutrient.items()
        for amount in values
    ]
    return make_input_tables(
        [make_product(*key) for key in amounts], readings, other_type=[7]
    )


def identical_products(count):
    """Build products with the same food group and identical nutrient values."""
    amounts = {
        ENERGY: 200,
        PROTEIN: 0.1,
        CARBOHYDRATE: 30.7,
        FAT: 3.3,
        SUGARS: 9,
        FIBER: 2,
    }
    readings = [(fdc_id, *item) for fdc_id in range(count) for item in amounts.items()]
    return make_input_tables(
        [make_product(fdc_id, "Ham") for fdc_id in range(count)], readings
    )


EDGE_CASE_TEXT = [
    None,
    "",
    "NA",
    " padded ",
    'say "cheese", twice',
    '"',
    '""',
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "back\\slash\\",
    '\\"',
    "#1",
    "crème 🍰",
    "\t",
]

INGREDIENTS = [
    None,
    "Ingredients: oats",
    "CAKE. ICING INGREDIENT: SUGAR",
    "INGREDIENTS:salt",
    "INGREINGREDIENTS: DIENTS: x",
    "ingredientsss: made from: milk",
]


def edge_case_catalogue(count=400):
    """Build a catalogue and matching revisions with missing, duplicate and invalid values.

    The data is skewed: one food has a third of the measurements, and a third of the products share
    the same nutrient values.
    """
    rng = random.Random(7)
    ids = rng.sample(range(-50, 5 * count), count)
    products = [
        make_product(
            fdc_id,
            rng.choice([*CATEGORY_CODES, *CATEGORY_CODES, None, "cheese", "Ham "]),
            brand_owner=rng.choice([None, "", "Owner", f"Owner {fdc_id % 40}"]),
            brand_name=rng.choice(EDGE_CASE_TEXT),
            ingredients=rng.choice(INGREDIENTS),
            serving_size=rng.choice([None, NAN, INFINITY, 12.5]),
            serving_size_unit=rng.choice([None, "", "g", "G", "g "]),
            market_country=rng.choice(EDGE_CASE_TEXT),
            discontinued_date=rng.choice(EDGE_CASE_TEXT[1:]),
        )
        for fdc_id in ids
    ]

    def maybe_corrupt(amount):
        edge_cases = [
            None,
            NAN,
            INFINITY,
            -INFINITY,
            -1.75,
            0.0,
            -0.0,
            100.0,
            100.25,
            1000.0,
            4000.0,
        ]
        return rng.choice(edge_cases) if rng.random() < 0.04 else amount

    readings = []
    for fdc_id in [*ids[5:], 99_998, 99_999]:
        grams = [
            rng.randrange(1, upper_bound) / 4
            for upper_bound in (100, 280, 120, 160, 40)
        ]
        grams = [5.0, 40.0, 10.0, 20.0, 2.0] if fdc_id % 3 == 0 else grams
        energy = 4 * grams[0] + 4 * grams[1] + 9 * grams[2]
        for nutrient_id, amount in enumerate(
            [energy, *grams, 4 * energy, grams[0], 1, 2], start=1
        ):
            readings += [(fdc_id, nutrient_id, maybe_corrupt(amount))] * rng.choice(
                [0] + [1] * 20 + [2]
            )
    readings += [
        (ids[9], rng.randint(1, 9), rng.randrange(200) / 4) for _ in readings[::2]
    ]
    rng.shuffle(readings)

    tables = make_input_tables(products, readings, other_type=ids[10:20])
    tables["food"] = [
        *(
            row | {"publication_date": rng.choice(EDGE_CASE_TEXT)}
            for row in tables["food"][:-5]
        ),
        {"fdc_id": ids[-1], "data_type": None},
        {"fdc_id": 99_999, "data_type": "branded_food"},
    ]
    revisions = [
        make_revision(
            revision_id,
            rng.randrange(-20, 300),
            rng.choice(ids),
            rng.randint(1, 9),
            maybe_corrupt(rng.choice([rng.randrange(400) / 4, 900.0, None, INFINITY])),
            hour=rng.randrange(0, 96, 6),
            delay=rng.choice([0, 24, 24.001, 200]),
            gone=rng.random() < 0.2,
        )
        for revision_id in rng.sample(range(10_000), 600)
    ]
    return tables | {
        "nutrient_revisions": revisions + revisions[:50] + revisions[:1] * 300
    }
