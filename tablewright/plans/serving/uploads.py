"""Validation, ingestion, scoring and evaluation of user-uploaded house CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablewright.operators.evaluation import summarize_errors
from tablewright.operators.reshaping import union_by_name
from tablewright.operators.splitting import TEST, TRAIN, VALID, in_split
from tablewright.plans.houses.tables import (
    BUILDING_CODE_COL,
    KEY_COL,
    PRICE_COL,
    SALE_DATE_COL,
    read_houses,
    read_split_houses,
)
from tablewright.plans.serving.training import PRICE_MODEL, ZONING_MODEL
from tablewright.runtime.reuse import run_concurrently, together
from tablewright.runtime.workspace import resolve_output_dir, settle
from tablewright.service.scoring import (
    Files,
    check_test_files,
    open_files,
    predictions,
    score_files,
)
from tablewright.service.training import fit_and_save, register
from tablewright.sources import schemas
from tablewright.sources.store import read_table, save_table
from tablewright.sources.uploads import ingest, parse_uploads, with_status


def _read_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads").select("upload_id", "file_bytes")


def uploads_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload matches the houses schema and has a valid key, and report any failures."""
    files = with_status(
        parse_uploads(_read_uploaded_files(spark, data_dir)),
        read_houses(spark, data_dir).schema,
        KEY_COL,
        [PRICE_COL],
    )
    return files.select(
        "upload_id", "n_records", "missing_columns", "extra_columns", "status"
    )


def ingest_house_files(spark: SparkSession, files: Files, output_dir: str) -> DataFrame:
    """Ingest a directory or table of uploads, writing typed rows to `records` and rejected input to `quarantine`."""
    parsed = open_files(spark, files)
    records, rejected = ingest(
        parsed.files, parsed.records, StructType.fromDDL(schemas.HOUSES_SCHEMA), KEY_COL
    )
    saved_records, _ = together(
        spark,
        lambda: save_table(records, f"{output_dir}/records"),
        lambda: save_table(rejected, f"{output_dir}/quarantine"),
    )
    return saved_records


def uploads_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all uploads into one typed table, regardless of encoding, delimiter and column order."""
    output_dir = resolve_output_dir(spark, output_dir, "uploads_ingest")
    records = ingest_house_files(
        spark, _read_uploaded_files(spark, data_dir), output_dir
    )
    output_cols = [
        KEY_COL,
        BUILDING_CODE_COL,
        "neighborhood",
        "lot_frontage",
        "lot_area",
        "central_air",
        SALE_DATE_COL,
        PRICE_COL,
    ]
    return records.select("upload_id", "record_no", "encoding", *output_cols)


def batch_score_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and register both house models, then score each upload with its requested model.

    Each model's predictions and rejects are written to `scored/<model>`, and uploads for other names to `unknown_model`.
    """
    base_dir = resolve_output_dir(spark, output_dir, "batch_score_uploads")
    houses = read_houses(spark, data_dir)
    uploads = read_table(spark, data_dir, "uploads")
    training_results = run_concurrently(
        spark,
        lambda request: fit_and_save(houses, request, base_dir),
        [PRICE_MODEL, ZONING_MODEL],
    )
    for result in training_results:
        register(result, base_dir)
    model_names = [result.name for result in training_results]

    def score_uploads(name: str) -> DataFrame:
        scored = score_files(
            spark,
            uploads.filter(col("model_name") == name),
            name,
            base_dir,
            f"{base_dir}/scored/{name}",
        )
        return scored.withColumn("model_name", lit(name))

    unmatched = uploads.filter(
        col("model_name").isNull() | ~col("model_name").isin(model_names)
    )
    save_table(
        unmatched.select(
            "upload_id", "model_name", lit("unknown_model").alias("reason")
        ),
        f"{base_dir}/unknown_model",
    )
    prediction_cols = [result.model.prediction_column for result in training_results]
    return union_by_name(run_concurrently(spark, score_uploads, model_names)).select(
        "upload_id", KEY_COL, "model_name", "neighborhood", PRICE_COL, *prediction_cols
    )


def extra_test_files_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the price model on its test split, and separately on each upload that includes prices.

    Uploads that fail validation are written to `refused` with the rejection reason.
    """
    base_dir = resolve_output_dir(spark, output_dir, "extra_test_files_evaluate")
    training_result = fit_and_save(
        settle(read_split_houses(spark, data_dir, TRAIN, VALID, TEST)),
        PRICE_MODEL,
        base_dir,
    )
    model = training_result.model
    rejected, records = check_test_files(
        spark,
        _read_uploaded_files(spark, data_dir),
        model.layout,
        KEY_COL,
        PRICE_COL,
        [PRICE_COL],
    )
    save_table(rejected, f"{base_dir}/refused")
    datasets = [
        predictions(records, model).withColumn(
            "dataset", col("upload_id").cast("string")
        ),
        training_result.predictions.filter(in_split(TEST)).withColumn(
            "dataset", lit(TEST)
        ),
    ]
    scored = union_by_name(
        dataset.select("dataset", PRICE_COL, model.prediction_column)
        for dataset in datasets
    )
    return summarize_errors(scored, PRICE_COL, model.prediction_column, ["dataset"])
