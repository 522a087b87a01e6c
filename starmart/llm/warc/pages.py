"""Archive web pages as WARC records with deduplicated payloads, and restore them."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.core.rows import prefilter_by_key, stepwise, to_utf8_bytes
from starmart.llm.warc.source import HEADER_SCHEMA, read_warc, write_warc
from starmart.operators.joins import join_skewed
from starmart.runtime.scratch import materialize

PAGE_ID_FIELD = "page-id"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(pages: DataFrame, folder: str, min_dedup_bytes: int = 100) -> None:
    """Append one record per (`page_id`, `url`, `html`) row to the archives in `folder`.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least `min_dedup_bytes` are
    deduplicated: the page with the smallest ID (nulls last) becomes the response record, and the others become
    revisit records with no payload. A null ID or URL omits that header field. Rows that match in all three
    columns produce identical records.
    """
    hashed_pages = pages.select(
        "page_id", "url", to_utf8_bytes("html").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    row_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_id = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    hashed_pages = hashed_pages.withColumn("record_id", record_id)

    with stepwise(pages.sparkSession, "archive") as workspace:
        original_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
            "record_id"
        ].alias("original")
        by_digest = hashed_pages.filter(F.length("payload") >= min_dedup_bytes).groupBy(
            "digest"
        )
        duplicate_digests = workspace.save(
            by_digest.agg(original_id, F.count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        candidates, non_candidates = prefilter_by_key(
            hashed_pages, F.col("digest"), duplicate_digests.select("digest")
        )
        with_original = join_skewed(
            candidates, duplicate_digests, "digest", "left"
        ).unionByName(non_candidates, allowMissingColumns=True)
        is_revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
        extra_headers = {
            PAGE_ID_FIELD: F.col("page_id").cast("string"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        }
        records = with_original.select(
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            "record_id",
            F.lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            F.col("url").alias("target_uri"),
            F.when(is_revisit, F.col("original")).alias("refers_to"),
            F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.map_from_arrays(
                F.lit(list(extra_headers)), F.array(*extra_headers.values())
            ).alias("headers"),
            F.lit(HTTP_HEADER).alias("http_header"),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
        write_warc(records, folder)


def restore_pages(
    spark: SparkSession, folder: str, **derived_columns: Column
) -> DataFrame:
    """Return each archived page's `page_id`, `url`, `record_type`, the page ID a revisit `refers_to`, and `html`.

    Keyword arguments define columns derived from `payload` to return instead of `html`. They are computed once
    per response and joined to its revisits; a revisit whose response is missing gets nulls.
    """
    derived_columns = derived_columns or {"html": F.col("payload").cast("string")}
    page_id = F.col("headers")[PAGE_ID_FIELD].cast("long").alias("page_id")
    page_columns = page_id, F.col("target_uri").alias("url"), "record_type"

    responses = read_warc(spark, folder, "record_type = 'response'").withColumns(
        derived_columns
    )
    responses = materialize(
        responses.select(*page_columns, "record_id", *derived_columns)
    )
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *derived_columns
    )
    revisits = read_warc(spark, folder, "record_type = 'revisit'", HEADER_SCHEMA)
    revisits = revisits.select(*page_columns, F.col("refers_to").alias("record_id"))
    resolved = join_skewed(
        revisits, originals.dropDuplicates(["record_id"]), "record_id", "left"
    )
    restored = resolved.unionByName(responses, allowMissingColumns=True)
    return restored.select(
        "page_id", "url", "record_type", "refers_to", *derived_columns
    )
