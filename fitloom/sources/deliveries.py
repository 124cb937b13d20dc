"""Incrementally load CSV lines into a typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.operators.blocks import cached
from fitloom.operators.joins import join_lookup
from fitloom.sources.catalog import Dataset
from fitloom.sources.csv_lines import (
    LINE_KEY,
    NO_HEADER,
    STATUS_BY_REASON,
    clean_lines,
    extract_file_headers,
    parse_lines,
)
from fitloom.sources.sinks import (
    AppendTable,
    UpsertTable,
    VersionedTable,
    generate_load_id,
)

KEY_SCHEMA = "file_name string, line_no bigint"
FILES_SCHEMA = "file_name string, load string, has_header boolean, names array<string>"


class IncrementalCsvLoader:
    """Maintain the plain Parquet tables `accepted` and `quarantine`, plus two internal tables, in one folder.

    Lines may be duplicated, out of order or spread across loads. Lines that arrive before their file's header are
    buffered in `waiting` and parsed when it arrives. `files` tracks which loads contain each file, so only the
    relevant partitions are read. An interrupted load can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str, dataset: Dataset):
        def create_table(name: str, schema: str) -> AppendTable:
            return AppendTable(
                spark, f"{folder}/{name}", f"{KEY_SCHEMA}, {schema}", LINE_KEY
            )

        self.dataset = dataset
        self.accepted = create_table("accepted", dataset.schema)
        self.quarantine = create_table(
            "quarantine", "status string, reason string, line_text string"
        )
        self.waiting = create_table("waiting", "line_text string")
        self.files = UpsertTable(
            VersionedTable(spark, f"{folder}/files"),
            FILES_SCHEMA,
            ["file_name", "load"],
            ["has_header"],
        )

    def load(self, lines_df: DataFrame) -> None:
        """Ingest a batch of (file_name, line_no, line_text) rows."""
        lines_df = clean_lines(lines_df)
        load_id = generate_load_id()
        # Register the load before writing any lines, so later loads can find its partial output if it fails.
        self.files.upsert(
            extract_file_headers(lines_df).withColumn("load", lit(load_id))
        )
        files_df = self.files.read()
        current_files_df = files_df.filter(col("load") == load_id)
        file_history_df = files_df.join(
            current_files_df.select("file_name"), "file_name", "left_semi"
        )
        prior_load_ids = []
        if self.accepted.exists:
            prior_load_ids = [
                row.load
                for row in file_history_df.filter(col("load") != load_id)
                .select("load")
                .distinct()
                .collect()
            ]
        if prior_load_ids:
            retry_df = join_lookup(
                self.waiting.read(prior_load_ids),
                current_files_df.filter("has_header").select("file_name"),
                "file_name",
            )
            lines_df = lines_df.unionByName(retry_df)

        headers_df = (
            (file_history_df if prior_load_ids else current_files_df)
            .filter("has_header")
            .select("file_name", "names")
            .distinct()
        )
        with cached(parse_lines(lines_df, headers_df, self.dataset)) as parsed_df:
            accepted_df = parsed_df.filter("status = 'ok'").select(
                *LINE_KEY, *self.dataset.columns
            )
            status_df = parsed_df.drop(*self.dataset.columns)
            is_missing_header = col("reason") == NO_HEADER
            self.accepted.append_new(accepted_df, load_id, prior_load_ids)
            self.quarantine.append_new(
                status_df.filter(~is_missing_header), load_id, prior_load_ids
            )
            self.waiting.append_new(
                status_df.filter(is_missing_header).drop("status", "reason"),
                load_id,
                prior_load_ids,
            )

    def rejected(self) -> DataFrame:
        """Return quarantined lines and lines still waiting for a header, with their text and rejection reason."""
        headers_df = (
            self.files.read()
            .filter("has_header")
            .select("file_name", "has_header")
            .distinct()
        )
        waiting_df = join_lookup(
            self.waiting.read(), headers_df, "file_name", "left"
        ).filter("has_header IS NULL")
        status_columns = {
            "status": lit(STATUS_BY_REASON[NO_HEADER]),
            "reason": lit(NO_HEADER),
        }
        return self.quarantine.read().unionByName(
            waiting_df.drop("has_header").withColumns(status_columns)
        )

    def outcomes(self) -> DataFrame:
        """Return every loaded line with its `status`, plus its parsed values if the status is 'ok'."""
        accepted_df = self.accepted.read().select(
            *LINE_KEY, lit("ok").alias("status"), *self.dataset.columns
        )
        return accepted_df.unionByName(
            self.rejected().select(*LINE_KEY, "status"), allowMissingColumns=True
        )
