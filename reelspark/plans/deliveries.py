"""Jobs that parse, validate and load the daily CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from reelspark.plans.dataset import Dataset
from reelspark.sources.scratch import resolve_output_root
from reelspark.sources.tables import write_table
from reelspark.warehouse import deliveries, refresh, store


def csv_read_unquoted(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse all files into fields with quoting disabled and write per-file skipped line counts."""
    fields, skipped_counts = deliveries.read_unquoted(
        Dataset(spark, data_dir)["source_lines"]
    )
    write_table(skipped_counts, resolve_output_root(spark, root), "skipped_line_counts")
    return fields


def csv_read_quoted(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse delivered metadata from quoted CSV into typed rows and write out malformed lines."""
    lines = Dataset(spark, data_dir)["source_lines"]
    records, skipped_lines = deliveries.read_quoted(lines, "movie_metadata")
    write_table(skipped_lines, resolve_output_root(spark, root), "skipped_lines")
    return records


def request_log_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write logged form submissions as typed requests and return them with '|'-delimited genres."""
    requests = deliveries.read_requests(Dataset(spark, data_dir)["source_lines"])
    stored_requests = write_table(
        requests, resolve_output_root(spark, root), "requests"
    )
    return stored_requests.withColumn("genres", array_join("genres", "|"))


def delivery_quality_gate(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Release only deliveries with records in all four sources and return a per-delivery report."""
    lines = Dataset(spark, data_dir)["source_lines"]
    report, _ = deliveries.release_deliveries(lines, resolve_output_root(spark, root))
    return report


def warehouse_with_deliveries(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and validate the warehouse from its sources and deliveries passing the quality gate."""
    data = Dataset(spark, data_dir)
    root = resolve_output_root(spark, root)
    _, released_lines = deliveries.release_deliveries(data["source_lines"], root)
    sources = {
        name: deliveries.union_delivered_rows(data[name], name, released_lines)
        for name in store.SOURCES
    }
    store.WarehouseLoader(spark, sources.get, root).load_all()
    return store.validate_tables(spark, root, list(store.TABLES))


def rating_delivery_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load valid rating lines, quarantine the rest, and return the status of every stored line."""
    lines = Dataset(spark, data_dir)["source_lines"]
    loaded, rejected = deliveries.load_ratings(lines, resolve_output_root(spark, root))
    loaded = loaded.withColumn("status", lit("loaded"))
    return rejected.drop("line_text").unionByName(loaded, allowMissingColumns=True)


def current_ratings_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert delivered ratings into the table holding the latest rating per user and movie."""
    data = Dataset(spark, data_dir)
    journal = refresh.open_current_ratings_journal(
        data["ratings"], resolve_output_root(spark, root)
    )
    delivered_ratings = deliveries.filter_valid_ratings(
        deliveries.read_ratings(data["source_lines"])
    )
    refresh.merge_ratings(journal, delivered_ratings)
    journal.commit()
    return journal.read(refresh.CURRENT_RATINGS)
