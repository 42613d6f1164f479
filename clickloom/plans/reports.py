"""One run that ingests the logs and writes the six standard reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.visits import VISIT_COLUMNS, VISIT_SCHEMA
from clickloom.operators.setops import union_all
from clickloom.plans import ads, categories, landing, sessions, text

REPORTS = (
    "word_count",
    "top_ads_per_province",
    "top_categories",
    "top_categories_by_clicks",
    "top_cities_per_category",
    "page_conversion",
)


def run_all_reports(
    spark: SparkSession,
    visits: DataFrame,
    landed_lines: DataFrame,
    ad_log: DataFrame,
    text_lines: DataFrame,
    output: str,
) -> DataFrame:
    """Ingest the landed visit lines, merge them into the visit records, and
    write the six reports as Parquet under ``output/<report>``.

    The landed lines are parsed once into ``output/landed`` (typed rows by
    day, invalid lines in quarantine, run totals observed on the way). The
    landed rows the visit records do not hold yet are written to
    ``output/added``; every visit report reads them beside ``visits``.
    Returns one row per output: its name, folder and row count (for
    ``landed``, the valid lines).
    """
    landed_path, added_path = f"{output}/landed", f"{output}/added"
    totals = landing.ingest_visit_files(landed_lines, landed_path)
    landed = landing.read_ingested_visits(spark, landed_path)
    landing.rows_to_add(visits, landed).write.mode("errorifexists").parquet(added_path)
    merged = union_all(visits.select(*VISIT_COLUMNS), spark.read.schema(VISIT_SCHEMA).parquet(added_path))
    results = {
        "word_count": text.word_count(text_lines),
        "top_ads_per_province": ads.top_ads_per_province(ad_log),
        "top_categories": categories.top_categories(merged),
        "top_categories_by_clicks": categories.top_categories_by_clicks(merged),
        "top_cities_per_category": categories.top_cities_per_category(merged),
        "page_conversion": sessions.page_conversion(merged),
    }
    summary = [(name, f"{output}/{name}") for name in REPORTS]

    def write(item: tuple[str, str]) -> None:
        name, path = item
        results[name].write.mode("errorifexists").parquet(path)

    # The six reports are independent jobs: submitted from separate threads,
    # Spark schedules their tasks side by side instead of one after another.
    with ThreadPoolExecutor(max_workers=len(summary)) as pool:
        list(pool.map(write, summary))
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("path", T.StringType())])
    listing = spark.createDataFrame(summary, schema)
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, path in summary
    ]
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    ingest = spark.createDataFrame([("landed", landed_path, totals["valid_lines"])], "report string, path string, rows long")
    return listing.join(all_counts, "report").unionByName(ingest)
