"""Land raw exports as typed tables.

Each reader checks that the columns later stages need are present before
any data is read, then reads with the declared schema so that every stage
sees the same types whatever the export inferred.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from calltone import schemas


class MissingInputError(ValueError):
    """An input table or one of its required columns is missing."""


def validate_columns(df: DataFrame, required, what: str = "input") -> DataFrame:
    """Fail early when ``df`` lacks any of ``required``; no job is started."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingInputError(f"{what} is missing column(s): {', '.join(missing)}")
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: same column order, declared types.

    Columns the input lacks become typed nulls; a cast only happens where
    the stored type differs from the declared one.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif have[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Timestamps in exchange files: pandas-style date and time, fraction only when present.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Options for CSV exports: a header line and quoted fields that may span lines.  Nothing between two
# commas is null and "" is an empty text, so no text may stand for null.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "nullValue": "\u0001",
               "timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "mode": "FAILFAST"}


def read_declared(spark: SparkSession, path: str, schema: T.StructType, required, what: str,
                  fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` with a declared schema after checking required columns.

    The presence check uses only the file footers (or the CSV header); the
    data is read lazily afterwards, so pruning and filter pushdown still
    apply.  CSV files get ``CSV_OPTIONS`` unless overridden.
    """
    if fmt == "csv":
        options = {**CSV_OPTIONS, **options}
        header = spark.read.format(fmt).options(**options).option("inferSchema", "false").load(path)
        validate_columns(header, required, what)
        return spark.read.format(fmt).options(**options).schema(schema).load(path)
    stored = spark.read.format(fmt).options(**options).load(path)
    validate_columns(stored, required, what)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    if all(stored_types.get(f.name) == f.dataType for f in schema.fields):
        return spark.read.format(fmt).options(**options).schema(schema).load(path)
    return conform(stored, schema)


# The landed tables in SQL over the raw ones (DuckDB dialect).
LANDED_TRANSCRIPTS_SQL = """
SELECT symbol, company_name, company_id, year, quarter, date, content, structured_content FROM transcripts
"""

LANDED_LABELS_SQL = """
SELECT symbol, company_name, year, quarter, date, block_idx, speaker, finbert_sentiment, finbert_confidence
FROM finbert_labels
"""


def land_transcripts(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw transcript export as a typed table; rows, nulls and repeats kept."""
    return read_declared(spark, path, schemas.TRANSCRIPTS, schemas.TRANSCRIPTS_REQUIRED,
                         "transcripts", fmt, **options)


def land_classifier_labels(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The classifier's output files as a typed table; NaN, nulls and repeats kept."""
    return read_declared(spark, path, schemas.CLASSIFIER_LABELS, schemas.CLASSIFIER_LABELS_REQUIRED,
                         "classifier labels", fmt, **options)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV exchange file with a header and quoted multi-line fields.

    ``multiLine`` files cannot be split, so convert large ones to Parquet once
    and read that instead.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)




@dataclass(frozen=True)
class Resources:
    """Tables that stand in for downloaded language resources.

    stop_words(word), lemmas(form, lemma), lexicon(token, valence),
    classifier_weights(token, weights), classifier_head(label_idx, label, bias),
    research_firms(alias, firm), classifier_model(file, content),
    vader_lexicon(token, kind, value).
    """

    stop_words: DataFrame
    lemmas: DataFrame
    lexicon: DataFrame = None
    classifier_weights: DataFrame = None
    classifier_head: DataFrame = None
    research_firms: DataFrame = None
    classifier_model: DataFrame = None
    vader_lexicon: DataFrame = None


RESOURCE_COLUMNS = {
    "stop_words": ["word"],
    "lemmas": ["form", "lemma"],
    "lexicon": ["token", "valence"],
    "classifier_weights": ["token", "weights"],
    "classifier_head": ["label_idx", "label", "bias"],
    "research_firms": ["alias", "firm"],
    "classifier_model": ["file", "content"],
    "vader_lexicon": ["token", "kind", "value"],
}

#: Tables that only some jobs need.
OPTIONAL_RESOURCES = ("research_firms", "classifier_model", "vader_lexicon")


def load_resources(spark: SparkSession, folder: str, names=None) -> Resources:
    """Read the resource tables stored as ``<folder>/<name>.parquet``."""
    names = names or [name for name in RESOURCE_COLUMNS if name not in OPTIONAL_RESOURCES]
    tables = {"stop_words": None, "lemmas": None}
    for name in names:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        tables[name] = validate_columns(df, RESOURCE_COLUMNS[name], name).select(*RESOURCE_COLUMNS[name])
    return Resources(**tables)
