"""Landed payloads as a stream: player lines kept current per game and
endpoint, rejects appended as they arrive.

Two queries share the source.  The first writes, per micro-batch, the lines
of the payload that wins each (game_id, endpoint) of the batch - the usable
payload fetched last, ties to the lowest id - to an upsert log, and readers
keep the winner over all batches.  So a late payload finds its place without
any state held between batches.  The second appends rejected payloads to a
file sink.  Both resume from their checkpoints after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.ingest import LINE_COLUMNS, choose_payloads, payload_player_lines
from courtline.sources.payloads import parse_payloads
from courtline.sources.schemas import BOX_PAYLOADS
from courtline.streaming.upserts import current_rows, write_batch

LINE_KEYS = ["game_id", "endpoint"]
LINES_SCHEMA = ("game_id string, endpoint string, team_id bigint, is_home int, "
                "position_in_team int, person_id bigint, first_name string, "
                "family_name string, comment string, minutes string, points double, "
                "field_goals_attempted double, game_date date")


def payload_stream(spark: SparkSession, source: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BOX_PAYLOADS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def start_payload_ingest(spark: SparkSession, source: str, out: str,
                         files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Start both queries; returns them.  ``out`` holds ``lines/``,
    ``rejects/`` and the two checkpoints."""
    parsed = parse_payloads(payload_stream(spark, source, files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        chosen = choose_payloads(batch)
        # One row without a player for each payload: it replaces older lines
        # even where the payload lists nobody.
        marks = chosen.select(*LINE_KEYS, "payload_id", "fetched_at")
        lines = payload_player_lines(chosen).select(*LINE_COLUMNS, "payload_id", "fetched_at")
        write_batch(lines.unionByName(marks, allowMissingColumns=True), f"{out}/lines", batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    lines_q = parsed.writeStream.foreachBatch(upsert) \
        .option("checkpointLocation", f"{out}/_checkpoints/lines") \
        .trigger(**trigger).start()
    rejects_q = parsed.filter(F.col("reason").isNotNull()).select(
        "payload_id", "game_id", "endpoint", "fetched_at", "http_status", "reason") \
        .writeStream.format("parquet").outputMode("append") \
        .option("path", f"{out}/rejects") \
        .option("checkpointLocation", f"{out}/_checkpoints/rejects") \
        .trigger(**trigger).start()
    return lines_q, rejects_q


def current_lines(spark: SparkSession, out: str) -> DataFrame:
    """Player lines of the current winner of every game and endpoint.

    A game's lines are replaced as a whole: all rows of the payload that wins
    (game_id, endpoint) are kept, those of others dropped.
    """
    rows = current_rows(spark, f"{out}/lines", LINE_KEYS,
                        [F.col("fetched_at"), -F.col("payload_id")])
    if rows is None:
        return spark.createDataFrame([], LINES_SCHEMA)
    return rows.filter("position_in_team IS NOT NULL").select(*LINE_COLUMNS)


def run_payload_ingest(spark: SparkSession, source: str, out: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far, then return the current lines."""
    for q in start_payload_ingest(spark, source, out, files_per_trigger):
        q.awaitTermination()
    return current_lines(spark, out)


def streaming_payload_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    from courtline.session import new_run_dir
    from courtline.sources.tables import stream_path
    return run_payload_ingest(spark, stream_path(root, "box_payloads"),
                              new_run_dir(spark, "payload_stream"))
