"""A named-entity recognition (NER) tagger trained on manually annotated posts.

Each token gets a BIO label (beginning, inside or outside of an entity) based on features of the
token and its neighbours. Tokenisation, training and inference all run in the JVM.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    last,
    lead,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    right,
    shiftright,
    when,
)

from reelspark.operators.joins import spread
from reelspark.sources.scratch import stage
from reelspark.sources.tables import create_literal_table, read_table, write_table
from reelspark.trending.entities import merge_tokens_into_entities

ENTITY_TYPES = ("PERSON", "ORG", "PLACE", "WORK")

_NUM_HASH_FEATURES = 2**15

# Match leading whitespace, then a URL, a word (up to any adjoining URL) or any other character.
_SPACE_PATTERN = r"[\s\p{Z}]"
_TOKEN_PATTERN = rf"(?s)\G{_SPACE_PATTERN}*+(https?://\S++|(?:(?!https?://)[\p{{L}}\p{{M}}\p{{Nd}}_])++|.)"

# A token's shape is the first pattern that matches its prefix, falling back to the token itself.
_SHAPE_PATTERNS = {
    "link": r"https?://",
    "lower case": r"\p{Ll}",
    "initial": r"\p{Lu}\z",
    "upper case": r"\p{Lu}\p{M}*\p{Lu}",
    "capitalised": r"\p{Lu}",
    "number": r"\p{Nd}",
    "caseless": r"\p{L}",
}


@dataclass(frozen=True)
class Tagger:
    """BIO tagger: class 0 is O; classes ``2n + 1`` and ``2n + 2`` are B and I for the n-th type."""

    model: LogisticRegressionModel
    types: tuple[str, ...]

    def save(self, spark: SparkSession, root: str) -> None:
        self.model.write().overwrite().save(f"{root}/tagger")
        types_df = create_literal_table(
            spark, [(list(self.types),)], "types array<string>"
        )
        write_table(types_df, root, "tagger_types")

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tagger":
        entity_types = (
            read_table(spark, root, "tagger_types", "types array<string>").first().types
        )
        return cls(LogisticRegressionModel.load(f"{root}/tagger"), tuple(entity_types))

    def __call__(self, texts: DataFrame) -> DataFrame:
        """Extract entities from (``text_id``, ``text``) rows, with offsets in code points."""
        tokens = _add_feature_vectors(_tokenize(texts))
        entity_tokens = self.model.transform(tokens).filter(col("prediction") > 0)
        label = col("prediction").cast("int") - 1
        entity_type = get(lit(list(self.types)), shiftright(label, 1))
        return merge_tokens_into_entities(
            entity_tokens.withColumn("entity_type", entity_type), label % 2 == 1
        )


def extract_post_texts(posts: DataFrame) -> DataFrame:
    """Return one raw ``text`` per post, using ``post_id`` as ``text_id``."""
    texts = posts.groupBy(col("post_id").alias("text_id")).agg(
        F.min("post_text").alias("text")
    )
    return texts.filter("text IS NOT NULL")


def train(
    texts: DataFrame,
    annotations: DataFrame,
    entity_types: tuple[str, ...] = ENTITY_TYPES,
) -> Tagger:
    """Train a tagger on the texts that have annotated ``spans``. Malformed spans are ignored."""
    # Add a dummy example so that empty annotations give a model that finds nothing, not an error.
    dummy_example = create_literal_table(
        texts.sparkSession, [([], 0)], "clues array<int>, label bigint"
    )
    examples = _build_training_examples(texts, annotations, entity_types).union(
        dummy_example
    )
    examples = stage(examples.groupBy("clues", "label").count())
    # Standardisation would under-regularise rare features, which would overfit missed annotations.
    classifier = LogisticRegression(
        family="multinomial",
        weightCol="count",
        standardization=False,
        regParam=3e-5,
        maxIter=20,
        probabilityCol="",
    )
    return Tagger(classifier.fit(_add_feature_vectors(examples)), entity_types)


def _build_training_examples(
    texts: DataFrame, annotations: DataFrame, entity_types: tuple[str, ...]
) -> DataFrame:
    """Return the feature hashes (``clues``) and ``label`` of each token in the annotated texts."""
    annotated = texts.join(
        annotations.withColumnRenamed("post_id", "text_id"), "text_id"
    )
    spans = (
        annotated.select("text_id", length("text").alias("n_chars"), "spans")
        .select("text_id", "n_chars", explode("spans").alias("span"))
        .filter(
            col("span.entity_type").isin(*entity_types)
            & (col("span.end_pos") <= col("n_chars"))
        )
        .groupBy("text_id", "span.start_pos")
        .agg(F.max("span").alias("span"))
    )
    latest_span = last("span", ignorenulls=True).over(
        Window.partitionBy("text_id").orderBy("n")
    )
    tokens = _tokenize(annotated).join(spans, ["text_id", "start_pos"], "left")
    type_position = array_position(lit(list(entity_types)), col("span.entity_type"))
    is_span_start = (col("span.start_pos") == col("start_pos")).cast("int")
    label = when(
        col("end_pos") <= col("span.end_pos"), 2 * type_position - is_span_start
    ).otherwise(0)
    return tokens.withColumn("span", latest_span).select("clues", label.alias("label"))


def _tokenize(texts: DataFrame) -> DataFrame:
    """Return one row per token with its offsets and feature hashes (``clues``)."""
    matches = arrays_zip(
        regexp_extract_all("text", lit(_TOKEN_PATTERN), 0).alias("piece"),
        regexp_extract_all("text", lit(_TOKEN_PATTERN), 1).alias("token"),
    )
    # Repartition before exploding: whole texts are cheaper to shuffle for the window than tokens.
    tokens = spread(texts, "text_id").select(
        "text_id", posexplode(matches).alias("n", "found")
    )
    tokens = tokens.select("*", "found.*")
    shape_matches = [
        col("token").rlike(rf"\A{pattern}") for pattern in _SHAPE_PATTERNS.values()
    ]
    shape = coalesce(
        *(when(is_match, shape_id) for shape_id, is_match in enumerate(shape_matches)),
        F.hash("token"),
    )
    tokens = tokens.withColumns({"shape": shape, "word": F.hash(lower("token"))})
    token_window = Window.partitionBy("text_id").orderBy("n")
    tokens = tokens.withColumns(
        {
            f"{name}_{offset}": (
                lead(name, offset, -1).over(token_window) if offset else col(name)
            )
            for name in ("word", "shape")
            for offset in range(-3, 4)
        }
    )

    def get_context_cols(name: str, *offsets: int) -> list[Column]:
        return [col(f"{name}_{offset}") for offset in offsets]

    feature_templates = [
        get_context_cols("word", 0),
        [lower(right("token", lit(2)))],
        get_context_cols("shape", -1, 0, 1),
        get_context_cols("shape", -2, -1, 0),
        get_context_cols("shape", 0, 1, 2),
    ]
    for direction in (-1, 1):
        for distance in (1, 2, 3):
            shape_offsets = range(0, direction * distance, direction)
            feature_templates.append(
                get_context_cols("word", direction * distance)
                + get_context_cols("shape", *shape_offsets)
            )
    feature_hashes = array(
        *(
            F.hash(lit(template_id), *cols)
            for template_id, cols in enumerate(feature_templates)
        )
    )
    end_pos = F.sum(length("piece")).over(
        token_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    tokens = tokens.withColumns(
        {"clues": feature_hashes, "end_pos": end_pos.cast("int")}
    )
    return tokens.withColumn("start_pos", col("end_pos") - length("token"))


def _add_feature_vectors(tokens: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.transform(tokens)
