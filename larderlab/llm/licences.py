"""Licence notice detection with a paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over unigrams and bigrams classifies each paragraph as a licence
family or ``unknown``. Its probabilities are calibrated on held-out examples. A prediction is
confirmed if the paragraph also contains most of the n-grams of one of that family's templates.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from larderlab.functions.numbers import sum_columns
from larderlab.llm import licence_texts
from larderlab.llm.samples import sample_doc_ids
from larderlab.runtime import materialize_deterministic, materialize

UNKNOWN = "unknown"

# Minimum fraction of a template's n-grams required to confirm a prediction.
MIN_TEMPLATE_OVERLAP = 0.8

# Training limits: corpus paragraphs sampled as ``unknown``, and vocabulary size.
BACKGROUND_PARAGRAPHS, MOST_NGRAMS = 2000, 20_000

# A blank line, or a line break after the end of a sentence. Other line breaks only wrap a line.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*\n)\s*"
_WORD = r"[\p{L}\p{N}]+"

# Stop words carry no licence signal unless paired with an informative word in a bigram.
_STOP_WORDS = (
    "a an and are as at be by c can for in is it not of on or that the this to was with"
)
_ONLY_STOP_WORDS = rf"^(({_STOP_WORDS.replace(' ', '|')}|\d+)( |$))+$"

# Matching corpus paragraphs may be notices, so they are excluded from negative sampling.
_LICENCE_KEYWORDS = r"(?i)licen[cs]|copyright|reserv|réserv|vorbehalt|domain|commons|permi|propriet|under"

# Examples per class, and per-word keep probabilities for noisy notices and synthetic negatives.
_EXAMPLES, _DAMAGED, _STRAY = 300, 0.88, 0.25


def _create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame from rows embedded as a literal in the query plan."""
    records = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
    parsed = from_json(lit(records), f"array<struct<{fields}>>")
    return materialize(spark.range(0, 1, 1, 1).select(inline(parsed)))


def _tokenize(text_col: str) -> Column:
    normalised = F.replace(lower(text_col), lit("licence"), lit("license"))
    return regexp_extract_all(normalised, lit(_WORD), 0)


def _explode_ngrams(paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each ``paragraph`` into one row per unigram and bigram."""
    next_words = F.slice("word", 2, greatest(size("word"), lit(1))).alias("next")
    return (
        paragraphs.select(*keys, _tokenize("paragraph").alias("word"))
        .select(*keys, inline(arrays_zip("word", next_words)))
        .withColumn("pair", concat("word", lit(" "), "next"))
        .select(*keys, explode(array("word", "pair")).alias("ngram"))
    )


def _collect_ngram_sets(ngrams: DataFrame, keys: Sequence[str]) -> DataFrame:
    return ngrams.groupBy(*keys).agg(sort_array(collect_set("ngram")).alias("ngrams"))


def _drop_stop_word_ngrams(ngrams: DataFrame) -> DataFrame:
    return ngrams.filter(~col("ngram").rlike(_ONLY_STOP_WORDS))


def _split_paragraphs(documents: DataFrame) -> DataFrame:
    """Split documents into one row per ``paragraph``, with its position in ``place``.

    The text hash distinguishes rows that share a ``doc_id``.
    """
    exploded = posexplode(split("text", _PARAGRAPH_END)).alias("place", "paragraph")
    hashed_docs = documents.select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    return hashed_docs.select("doc_id", "text_hash", exploded)


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier and the templates used to confirm its predictions.

    The first class is ``unknown``. ``weights`` has one row per ``ngram`` and ``templates`` one per
    ``family``; both sizes are bounded at training time. Calibration adds ``unknown_shift`` to the
    first logit, then divides all logits by ``temperature``.
    """

    classes: Sequence[str]
    weights: DataFrame
    intercepts: Sequence[float]
    templates: DataFrame
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def logits(self, paragraphs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each paragraph's in-vocabulary ``ngrams`` and its ``logits``.

        Paragraphs with no in-vocabulary n-grams are dropped.
        """
        weights = broadcast(self.weights)
        known_ngrams = _explode_ngrams(paragraphs, keys).join(
            weights, "ngram", "left_semi"
        )
        logit_cols = (
            F.sum(col("weights")[i]) + bias for i, bias in enumerate(self.intercepts)
        )
        return (
            _collect_ngram_sets(known_ngrams, keys)
            .select(*keys, explode("ngrams").alias("ngram"))
            .join(weights, "ngram")
            .groupBy(*keys)
            .agg(
                collect_list("ngram").alias("ngrams"),
                array(*logit_cols).alias("logits"),
            )
        )


def _class_probability(
    label: Column, n_classes: int, temperature: Column, unknown_shift: Column
) -> Column:
    """Compute the calibrated softmax probability of class ``label`` using column arithmetic."""
    logits = col("logits")
    label_logit = get(logits, label) + when(label == 0, unknown_shift).otherwise(0)
    shifted_logits = [
        logits[0] + unknown_shift,
        *(logits[i] for i in range(1, n_classes)),
    ]
    return 1 / sum_columns(
        exp((logit - label_logit) / temperature) for logit in shifted_logits
    )


def _generate_examples(
    spark: SparkSession, templates: Sequence[tuple[str, str]], seed: int
) -> DataFrame:
    """Generate equally many examples from each family, with added context and random word dropout.

    Examples of ``unknown`` are hard negatives and a few isolated words sampled from a template.
    """
    labelled_texts = [
        *templates,
        *((UNKNOWN, text) for text in licence_texts.HARD_NEGATIVES),
    ]
    families = (
        _create_literal_df(
            spark, labelled_texts, {"family": "string", "text": "string"}
        )
        .groupBy("family")
        .agg(sort_array(collect_list("text")).alias("texts"))
        .select("*", explode(sequence(lit(0), lit(_EXAMPLES - 1))).alias("copy"))
        .withColumn("example", xxhash64("family", "copy", lit(seed)))
    )

    def hash_uniform(*salt: Column) -> Column:
        return pmod(xxhash64("example", *salt), lit(10_000)) / 10_000

    def hash_choice(choices: Column, salt: str) -> Column:
        return get(choices, floor(hash_uniform(lit(salt)) * size(choices)).cast("int"))

    context = hash_choice(lit(list(licence_texts.CONTEXT_TEMPLATES)), "surroundings")
    full_text = F.replace(context, lit("{}"), hash_choice(col("texts"), "text"))
    rand = hash_uniform(lit("kind"))
    is_negative = rand < 0.15
    keep_prob = when(rand < 0.15, _STRAY).when(rand < 0.55, _DAMAGED).otherwise(1)
    tokens = F.filter(_tokenize("whole"), lambda word, i: hash_uniform(i) < keep_prob)
    return families.withColumn("whole", full_text).select(
        "example",
        when(is_negative, UNKNOWN).otherwise(col("family")).alias("family"),
        call_function(
            "array_join", tokens, when(is_negative, " x ").otherwise(" ")
        ).alias("paragraph"),
    )


def _sample_negatives(documents: DataFrame, max_samples: int, seed: int) -> DataFrame:
    """Sample corpus paragraphs without licence keywords by hash, at most one per document."""
    sampled_ids = sample_doc_ids(documents, max_samples, seed)
    paragraphs = _split_paragraphs(
        documents.join(broadcast(sampled_ids), "doc_id", "left_semi")
    )
    sample_key = struct(xxhash64("paragraph", lit(seed)).alias("example"), "paragraph")
    return (
        paragraphs.filter(~col("paragraph").rlike(_LICENCE_KEYWORDS))
        .groupBy("doc_id")
        .agg(F.min(sample_key).alias("draw"))
        .select("draw.example", lit(UNKNOWN).alias("family"), "draw.paragraph")
    )


def _calibrate(model: LicenceModel, examples: DataFrame) -> LicenceModel:
    """Return the model with temperature and shift tuned by grid search to minimise log loss."""
    grid = product(
        (0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0), (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
    )
    params = array(*(struct(lit(t).alias("t"), lit(s).alias("s")) for t, s in grid))
    scored = model.logits(examples, ["example", "label"]).select("*", inline(params))
    label_prob = _class_probability(
        col("label"), len(model.classes), col("t"), col("s")
    )
    losses = scored.groupBy("t", "s").agg(F.sum(-log(label_prob + 1e-12)))
    temperature, shift, _ = min(
        sorted(losses.collect()), key=lambda row: round(row[2], 6)
    )
    return replace(model, temperature=temperature, unknown_shift=shift)


def train_licence_model(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    max_ngrams: int = MOST_NGRAMS,
    seed: int = 0,
) -> LicenceModel:
    """Train and calibrate a licence classifier from ``templates``, given as (family, text) pairs.

    Family examples are generated by augmenting the templates, which default to the built-in ones.
    Up to ``background_paragraphs`` additional ``unknown`` examples are sampled from ``documents``,
    which may be empty. A quarter of all examples is held out for calibration.
    """
    spark, templates = documents.sparkSession, templates or licence_texts.templates()
    classes = [UNKNOWN, *sorted({family for family, _ in templates})]
    label = (array_position(lit(classes), col("family")) - 1).cast("int").alias("label")
    examples = _generate_examples(spark, templates, seed).unionByName(
        _sample_negatives(documents, background_paragraphs, seed)
    )
    examples = materialize_deterministic(
        examples.select("example", label, "paragraph"), ["example"], 1
    )
    is_holdout = pmod("example", lit(4)) == 0

    texts = [*templates, *((UNKNOWN, text) for text in licence_texts.HARD_NEGATIVES)]
    templates_df = _create_literal_df(
        spark, texts, {"family": "string", "paragraph": "string"}
    )
    keys = ["family", "paragraph"]
    templates_df = materialize(
        _collect_ngram_sets(
            _drop_stop_word_ngrams(_explode_ngrams(templates_df, keys)), keys
        ).coalesce(1)
    )
    counts = (
        templates_df.select(explode("ngrams").alias("ngram")).groupBy("ngram").count()
    )
    vocabulary = [
        row.ngram for row in counts.orderBy(desc("count"), "ngram").take(max_ngrams)
    ]

    keys = ["example", "label"]
    train_df = _collect_ngram_sets(
        _explode_ngrams(examples.filter(~is_holdout), keys), keys
    )
    vectoriser = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    lr_model = LogisticRegression(
        family="multinomial",
        maxIter=40,
        regParam=5e-4,
        elasticNetParam=0.1,
        standardization=False,
    ).fit(
        materialize(
            vectoriser.transform(train_df).coalesce(1).sortWithinPartitions("example")
        )
    )

    weights = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.tolist(), strict=True
    )
    model = LicenceModel(
        classes,
        _create_literal_df(
            spark, list(weights), {"ngram": "string", "weights": "array<double>"}
        ),
        lr_model.interceptVector.toArray().tolist(),
        templates_df.groupBy("family").agg(collect_list("ngrams").alias("templates")),
    )
    return _calibrate(model, examples.filter(is_holdout))


def classify_paragraphs(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Classify paragraphs and return those more likely to be a notice than ``unknown``.

    Each row has the zero-based paragraph position (``place``), the predicted ``family`` and its
    ``probability``, the highest n-gram overlap with a template of that family (``similarity``),
    and whether that overlap reaches ``MIN_TEMPLATE_OVERLAP`` (``confirmed``).
    """
    keys = ["doc_id", "text_hash", "place"]
    calibration = len(model.classes), lit(model.temperature), lit(model.unknown_shift)
    family_logits = F.slice("logits", 2, len(model.classes))
    predicted_label = array_position(family_logits, array_max(family_logits)).cast(
        "int"
    )
    family = get(lit(list(model.classes)), "likeliest").alias("family")
    probability = F.round(_class_probability(col("likeliest"), *calibration), 6).alias(
        "probability"
    )
    overlaps = transform(
        "templates", lambda t: size(array_intersect(t, "ngrams")) / size(t)
    )
    return (
        model.logits(_split_paragraphs(documents), keys)
        .filter(_class_probability(lit(0), *calibration) < 0.5)
        .withColumn("likeliest", predicted_label)
        .select(*keys, "ngrams", family, probability)
        .join(broadcast(model.templates), "family")
        .select(*keys, "family", "probability", array_max(overlaps).alias("similarity"))
        .withColumn("confirmed", col("similarity") >= MIN_TEMPLATE_OVERLAP)
    )


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Classify every paragraph and aggregate the detected notices per document.

    Returns one row per input row: ``doc_id``; the family of the most probable confirmed notice as
    ``licence``, or ``unknown``, with that notice's ``probability`` and ``paragraph`` index; all
    confirmed ``families`` as a sorted, comma-separated string; and the counts of confirmed and
    unconfirmed notices. Ties in probability go to the earliest notice.

    Null and empty texts are ``unknown``. Duplicate rows and null ids are scanned like any others.
    Texts are never truncated. Empty input returns no rows.
    """
    confirmed = col("confirmed")
    notice = struct("probability", (-col("place")).alias("earliness"), "family")
    notice_summary = (
        classify_paragraphs(documents, model)
        .groupBy(col("doc_id").alias("found_id"), col("text_hash").alias("found_hash"))
        .agg(
            F.max(when(confirmed, notice)).alias("best"),
            sort_array(collect_set(when(confirmed, col("family")))).alias("families"),
            count_if(confirmed).alias("n_confirmed"),
            count_if(~confirmed).alias("n_unconfirmed"),
        )
    )
    doc_keys = documents.select("doc_id", xxhash64("text").alias("text_hash"))
    join_condition = expr("doc_id <=> found_id AND text_hash = found_hash")
    return doc_keys.join(materialize(notice_summary), join_condition, "left").select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("licence"),
        "best.probability",
        (-col("best.earliness")).alias("paragraph"),
        concat_ws(",", "families").alias("families"),
        *(
            coalesce(name, lit(0)).alias(name)
            for name in ("n_confirmed", "n_unconfirmed")
        ),
    )
