"""Convert whole-file gzip WARC archives to a seekable format, and write and read archived pages.

An archive stored as a single gzip stream is not splittable: one task must read it sequentially. `normalise_archives`
writes each record as a separate gzip member and stores its offset in a sidecar index, enabling parallel reads.

Tasks open archives through Arrow file systems, which read credentials from the executor environment.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from venturelake.llm.columns import text_or_empty
from venturelake.llm.warc_files import INDEX_SUFFIX, normalise_file, read_members
from venturelake.operators.joins import lookup_join
from venturelake.runtime import materialize, create_scratch_folder, scratch_scope
from venturelake.sources.filesystem import HadoopFileSystem, join_path

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, target_uri string"
)
_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 8 << 20


def normalise_archives(
    spark: SparkSession, source_dir: str, target_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite each `*.gz` file in `source_dir` to `target_dir` with one gzip member per record and a sidecar index.

    Returns a manifest with one row per file: `source`, `archive`, the `records` count, and `damage`, the corruption
    error that stopped processing, if any. Files are streamed, so they can be any size. Multi-member files are
    supported and empty files are skipped. Raises `FileExistsError` if the target already contains archives.
    """
    fs = HadoopFileSystem(spark)
    if fs.last_match(join_path(target_dir, "*.warc.gz")):
        raise FileExistsError(f"{target_dir} already holds archives.")
    fs.make_folder(target_dir)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for job in batch.to_pylist():
                record_count, error = normalise_file(
                    job["source"], job["archive"], level
                )
                yield pa.RecordBatch.from_pylist(
                    [job | {"records": record_count, "damage": error}], _MANIFEST_SCHEMA
                )

    files_df = spark.read.format("binaryFile").load(
        source_dir, pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    stem = substring_index(substring_index("path", "/", -1), ".", 1)
    archive_path = format_string(
        "%s/%s-%016x.warc.gz", lit(fs.qualified(target_dir)), stem, xxhash64("path")
    )
    jobs_df = files_df.select(
        col("path").alias("source"), archive_path.alias("archive")
    )
    return materialize(
        jobs_df.mapInArrow(normalise_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read sidecar indexes as rows of `offset`, `length`, `record_type`, `record_id`, `target_uri` and `index`."""
    index_df = spark.read.schema(_INDEX_SCHEMA).json(
        archive_dir, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return index_df.withColumn("index", col("_metadata.file_path"))


def read_records(index_df: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the records referenced by `read_index` rows: `archive`, `offset`, `fields` (lowercase keys) and `payload`.

    Filter the index to fetch a subset of records. Each archive is read in independent splits of `split_bytes`.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            archive_path = unquote(split["index"]).removesuffix(INDEX_SUFFIX)
            rows, buffered_bytes = [], 0
            for (offset, _), (fields, payload) in zip(
                split["places"], read_members(archive_path, split["places"])
            ):
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
                rows.append(
                    {
                        "archive": archive_path,
                        "offset": offset,
                        "fields": fields,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(payload)
            yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)

    # A split costs far more to read than its row size suggests, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_df.select(
            "index",
            floor(col("offset") / split_bytes).alias("split"),
            "offset",
            "length",
        )
        .repartition(num_partitions, "index", "split")
        .groupBy("index", "split")
        .agg(collect_list(array("offset", "length")).alias("places"))
        .mapInArrow(read_splits, from_arrow_schema(_RECORDS_SCHEMA))
    )


def archive_pages(
    pages_df: DataFrame,
    target_dir: str,
    min_dedup_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to indexed archives in `target_dir`.

    Spark's writer compresses whole files, so its output is normalised afterwards. Identical payloads of at least
    `min_dedup_bytes` are deduplicated: the lowest page id gets the response record, and the others get revisit
    records without a payload.

    Null html becomes an empty payload, a null URL becomes `about:blank`, and line breaks in URLs are escaped. A page
    with a null id can be a revisit but never the target of one. Rows with the same id and payload are all written and
    share a record id. Empty input produces archives with no records. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_scope():
        staging_dir = create_scratch_folder(spark, "archives")
        records_df = _with_original_ids(pages_df, min_dedup_bytes).select(
            _record(warc_date)
        )
        writer = records_df.write.mode("append").option(
            "zlib.compress.level", "BEST_SPEED"
        )
        writer.text(staging_dir, compression="gzip", lineSep="\r\n\r\n")
        if (
            corrupt := normalise_archives(spark, staging_dir, target_dir)
            .where(col("damage").isNotNull())
            .first()
        ):
            raise OSError(
                f"{corrupt.source} was damaged after it was written: {corrupt.damage}"
            )


def read_archived_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read `archive_pages` output as `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`.

    Sizes and digests are computed from the stored payloads. A revisit inherits them from the response it references.
    """
    fields = col("fields")
    df = materialize(
        read_records(read_index(spark, archive_dir)).select(
            fields["page-id"].cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    is_revisit = col("record_type") == REVISIT
    responses_df = df.where(~is_revisit)
    revisits_df = df.where(is_revisit).drop("payload_bytes", "payload_digest")
    originals_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_df = responses_df.unionByName(
        lookup_join(revisits_df, originals_df, "response"), allowMissingColumns=True
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _with_original_ids(pages_df: DataFrame, min_dedup_bytes: int) -> DataFrame:
    """Add the payload `digest` and, for revisits, the `original` page id. Groups by digest rather than payload."""
    html = text_or_empty("html")
    payloads_df = pages_df.select(
        "page_id", "url", html.alias("html"), sha2(html, 256).alias("digest")
    )
    duplicates_df = materialize(
        payloads_df.where(octet_length("html") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    return lookup_join(payloads_df, duplicates_df, "digest").withColumn(
        "original", nullif("original", "page_id")
    )


def _record(warc_date: str) -> Column:
    """Serialise a WARC record without its two trailing CRLFs. Null header fields are omitted."""
    is_revisit = col("original").isNotNull()
    http_header = concat(
        lit(_HTTP_HEADER), octet_length("html").cast("string"), lit("\r\n\r\n")
    )
    body = when(is_revisit, "").otherwise(col("html"))
    uri = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": coalesce(uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines),
        lit("\r\n\r\n"),
        http_header,
        body,
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so revisits can reference their response and task retries write identical records."""
    name_hash = md5(concat_ws(":", col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
