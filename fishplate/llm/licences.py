"""Licence notice detection with a trained paragraph classifier, evaluated in pure Spark SQL.

A multinomial logistic regression on binary unigram and bigram features predicts each paragraph's licence family, or
``unknown``. The softmax temperature and the ``unknown`` bias are calibrated on a holdout set. A prediction is
confirmed only if the paragraph also contains most of the n-grams of one of the family's templates.
"""

import json
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fishplate.functions.cells import literal
from fishplate.functions.draws import hash_uniform
from fishplate.llm.columns import let
from fishplate.llm.licence_notices import (
    STOP_WORDS,
    HARD_NEGATIVES,
    NEUTRAL_PHRASES,
    TEMPLATES,
)
from fishplate.llm.steps import stored
from fishplate.operators.ranking import bounded_sample

UNKNOWN = "unknown"
PARAGRAPH_BREAK = "\n"
WORD_PATTERN = r"[\p{L}\d]+"
MIN_SIMILARITY = 0.6
MAX_BACKGROUND_DOCUMENTS = 300
MAX_BACKGROUND_PARAGRAPHS = 2000
VARIANTS_PER_TEMPLATE = 40
WORD_DROPOUT = 0.12
HOLDOUT_FRACTION = 0.25
REGULARIZATION = 1e-4
TEMPERATURES = [2 ** (step / 4) for step in range(-4, 9)]
UNKNOWN_BIASES = [step / 2 for step in range(-4, 7)]


@dataclass(frozen=True)
class LicenceModel:
    """Classifier weights for the n-grams of the reference texts. Model size is independent of the corpus."""

    classes: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    def margins(self, ngrams: Column) -> Column:
        weights = _nested_literal(self.weights, "map<string, array<double>>")
        intercepts = _nested_literal(self.intercepts, "array<double>")
        return F.aggregate(
            ngrams,
            intercepts,
            lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda a, b: a + b),
        )

    def finding(self, ngrams: Column) -> Column:
        """Return the predicted ``family``, its ``probability`` and the ``similarity`` to its best-matching template.

        Similarity is the fraction of the template's n-grams that occur in ``ngrams``.
        """
        templates = _nested_literal(self.templates, "map<string, array<array<string>>>")

        def build_prediction(probabilities: Column) -> Column:
            family = F.lit(self.classes)[
                F.array_position(probabilities, F.array_max(probabilities)) - 1
            ]
            overlaps = F.transform(
                templates[family],
                lambda template: F.size(F.array_intersect(template, ngrams))
                / F.size(template),
            )
            probability = F.array_max(probabilities)
            similarity = F.array_max(overlaps)
            return F.struct(
                family.alias("family"),
                probability.alias("probability"),
                similarity.alias("similarity"),
            )

        return let(
            _softmax(
                self.margins(ngrams), F.lit(self.temperature), F.lit(self.unknown_shift)
            ),
            build_prediction,
        )


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_documents: int = MAX_BACKGROUND_DOCUMENTS,
    max_paragraphs: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenceModel:
    """Train the classifier on augmented templates, with hard negatives and background text labelled ``unknown``.

    The background text is a sample of at most ``max_paragraphs`` paragraphs from up to ``max_documents`` rows of
    ``docs``, excluding paragraphs that resemble a template. ``docs`` may be empty.
    """
    classes = [UNKNOWN, *templates]
    texts_by_class = {UNKNOWN: HARD_NEGATIVES, **templates}
    vocabulary = sorted(
        {
            ngram
            for texts in texts_by_class.values()
            for text in texts
            for ngram in _extract_ngrams(text)
        }
    )
    template_ngrams = {
        family: [_extract_ngrams(text) for text in texts]
        for family, texts in templates.items()
    }

    sampled = bounded_sample(docs.select("text"), max_documents)
    paragraphs = stored(
        sampled.select(
            F.explode(F.split("text", PARAGRAPH_BREAK)).alias("text")
        ).distinct()
    )
    background = bounded_sample(paragraphs, max_paragraphs).withColumns(
        {"label": F.lit(0), "lot": hash_uniform("text")}
    )
    variants = _augment_templates(
        docs.sparkSession, [texts_by_class[label] for label in classes]
    ).withColumn("is_sure", F.lit(True))
    examples = (
        variants.unionByName(background, allowMissingColumns=True)
        .repartition(1)
        .sortWithinPartitions("lot")
    )
    examples = stored(
        examples.withColumn(
            "grams", _paragraph_features(PARAGRAPH_BREAK, vocabulary)[0]
        ).drop("text")
    )
    all_templates = _nested_literal(
        [ngrams for group in template_ngrams.values() for ngrams in group],
        "array<array<string>>",
    )
    resembles_template = F.exists(
        all_templates,
        lambda template: 3 * F.size(F.array_intersect(template, "grams"))
        > F.size(template),
    )
    examples = examples.filter(F.col("is_sure") | ~resembles_template)

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=REGULARIZATION, standardization=False, tol=1e-4
    )
    lr_model = estimator.fit(
        vectorizer.transform(examples.filter(F.col("lot") >= HOLDOUT_FRACTION))
    )
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    model = LicenceModel(
        classes, weights, lr_model.interceptVector.toArray().tolist(), template_ngrams
    )
    return _calibrate(model, examples.filter(F.col("lot") < HOLDOUT_FRACTION))


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = MIN_SIMILARITY,
    paragraph_break: str = PARAGRAPH_BREAK,
    name: str = "notices",
) -> DataFrame:
    """Add array column ``name`` with one entry per paragraph of ``text`` that is not classified as ``unknown``.

    Each entry has ``paragraph`` (zero-based), ``family``, ``probability``, ``similarity`` and ``confirmed``, which is
    true if the similarity is at least ``min_similarity``. Ties resolve to ``unknown``, then to the first family
    listed. Null and empty texts have no entries. Full texts are scanned row by row without a shuffle, so duplicate
    rows and all columns other than ``name`` are preserved.
    """

    def classify_paragraph(ngrams: Column, index: Column) -> Column:
        return F.when(
            F.size(ngrams) > 0, model.finding(ngrams).withField("paragraph", index)
        )

    def add_confirmed_flag(notice: Column) -> Column:
        fields = (
            notice[field].alias(field)
            for field in ("paragraph", "family", "probability", "similarity")
        )
        return F.struct(
            *fields, (notice["similarity"] >= min_similarity).alias("confirmed")
        )

    predictions = F.transform(
        _paragraph_features(paragraph_break, list(model.weights)), classify_paragraph
    )
    return docs.withColumn(
        name,
        F.transform(
            F.filter(predictions, lambda x: x["family"] != UNKNOWN), add_confirmed_flag
        ),
    )


def confirmed_families(notices: Column | str) -> Column:
    """Return the sorted, distinct licence families of a row's confirmed notices."""
    return F.array_sort(
        F.array_distinct(
            F.filter(notices, lambda notice: notice["confirmed"])["family"]
        )
    )


def _paragraph_features(paragraph_break: str, vocabulary: list[str]) -> Column:
    """Return the distinct in-vocabulary unigrams and bigrams for each paragraph of ``text``.

    Every vocabulary entry contains an informative word, so paragraphs without one skip bigram generation.
    """
    informative_words = sorted(
        {
            word
            for ngram in vocabulary
            for word in ngram.split()
            if _is_informative(word)
        }
    )
    is_informative, in_vocabulary = (
        f"gram -> gram IN ({', '.join(map(literal, terms))})"
        for terms in (informative_words, vocabulary)
    )
    paragraphs = f"split(coalesce(text, ''), {literal(paragraph_break)})"
    words = f"regexp_extract_all(replace(lower(paragraph), 'licenc', 'licens'), {literal(WORD_PATTERN)}, 0)"
    bigrams = "transform(words, (word, place) -> word || ' ' || get(words, place + 1))"
    features = f"if(exists(words, {is_informative}), array_distinct(filter(words || {bigrams}, {in_vocabulary})), array())"
    return F.expr(
        f"transform(transform({paragraphs}, paragraph -> {words}), words -> {features})"
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def _extract_ngrams(text: str) -> list[str]:
    words = _tokenize(text)
    return sorted(
        {
            " ".join(ngram)
            for ngram in (*zip(words), *pairwise(words))
            if any(map(_is_informative, ngram))
        }
    )


def _is_informative(word: str) -> bool:
    return len(word) > 1 and not word.isdigit() and word not in STOP_WORDS


def _augment_templates(
    spark: SparkSession, texts_by_class: Sequence[Sequence[str]]
) -> DataFrame:
    """Generate augmented examples for each class as ``label``, ``text`` and ``lot`` (a pseudo-random split key).

    Each variant applies word dropout and may append a neutral phrase. Words used by few classes are never dropped.
    Individual words are also emitted as ``unknown`` examples.
    """
    class_counts = Counter(
        word for texts in texts_by_class for word in set(_tokenize(" ".join(texts)))
    )
    records = [
        {
            "label": label,
            "words": (words := _tokenize(text)),
            "rare": [word for word in words if class_counts[word] <= 2],
        }
        for label, texts in enumerate(texts_by_class)
        for text in texts
    ]
    records = _nested_literal(
        records, "array<struct<label: int, words: array<string>, rare: array<string>>>"
    )
    rows = spark.range(VARIANTS_PER_TEMPLATE, numPartitions=1).select(
        "id", F.inline(records)
    )
    retained_words = F.filter(
        "words",
        lambda word, index: F.array_contains("rare", word)
        | (hash_uniform("id", "words", index) >= WORD_DROPOUT),
    )
    phrase = F.get(
        F.lit(list(NEUTRAL_PHRASES)),
        (F.col("id") % (2 * len(NEUTRAL_PHRASES))).cast("int"),
    )
    variants = rows.select(
        "label",
        F.concat_ws(" ", retained_words, phrase).alias("text"),
        hash_uniform("id", "words").alias("lot"),
    )
    return variants.union(
        rows.select(
            F.lit(0),
            F.get("words", F.col("id").cast("int")),
            hash_uniform("words", "id"),
        )
    ).dropna()


def _calibrate(model: LicenceModel, holdout: DataFrame) -> LicenceModel:
    """Grid-search the temperature and ``unknown`` bias, and return the model with the lowest holdout log loss."""
    trials = (
        stored(holdout.select("label", model.margins(F.col("grams")).alias("margins")))
        .withColumn("temperature", F.explode(F.lit(TEMPERATURES)))
        .withColumn("unknown_shift", F.explode(F.lit(UNKNOWN_BIASES)))
    )
    likelihood = _softmax(
        F.col("margins"), F.col("temperature"), F.col("unknown_shift")
    )[F.col("label")]
    losses = trials.groupBy("temperature", "unknown_shift").agg(
        F.avg(-F.log(likelihood)).alias("loss")
    )
    return replace(
        model, **losses.orderBy(*reversed(losses.columns)).drop("loss").first().asDict()
    )


def _softmax(margins: Column, temperature: Column, unknown_bias: Column) -> Column:
    scaled = F.transform(
        margins,
        lambda margin, label: margin / temperature
        + (label == 0).cast("int") * unknown_bias,
    )

    def exponentiate(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: F.transform(
                logits, lambda logit: F.exp(logit - max_logit)
            ),
        )

    def normalize(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda a, b: a + b,
            lambda total: F.transform(values, lambda x: x / total),
        )

    return let(let(scaled, exponentiate), normalize)


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON.

    Spark parses it once during planning, which is much faster than constructing it element by element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
