"""WARC archives of pages and a globally ordered index of their captures.

Pages are written as gzipped WARC files by Spark's text writer, whose line separator is
the blank line pair that ends a record, and read back by length. A page whose payload
repeats that of another one is stored as a revisit of it.

The index is built by an external merge. Each batch of records read back becomes a run,
sorted where it was read. Ranges of URL keys are then dealt to tasks, and each task
merges its runs with a loser tree, so the ranges in order form one capture history.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.contamination import small
from ledgerlens.llm.expressions import ascii_lower
from ledgerlens.llm.storage import checkpointed, shared_folder

END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 1000
RANGE_ROWS = 100_000
ENTRY = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, file string, record long"
#: What a revisit record states about itself: its payload has the same digest as that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """The url with its host's labels reversed, so pages of a domain are neighbours."""
    host = ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def captures(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``, ``captured_at``) with digests, and for a repeated
    payload of ``LEAST_REVISIT_BYTES`` or more the largest page id that has it as ``refers_to``."""
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select(
        "page_id", F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("")).alias("url"), "captured_at",
        payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"),
    )
    repeated = checkpointed(
        digested.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy(F.col("payload_digest").alias("digest"))
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    return digested.join(small(repeated), F.col("payload_digest") == F.col("digest"), "left").withColumn(
        "refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page into gzipped WARC files in the new folder ``folder``."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes", F.lit(END))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "page_id", F.lit(">\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Date: "), "captured_at", F.lit("\r\nWARC-Payload-Digest: sha1:"), "payload_digest",
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes")), F.lit(END),
        http, F.when(revisit, "").otherwise(F.col("payload")),
    )
    captures(pages).select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def records(parts: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from an archive cut at every ``END``.

    A block may contain ``END`` itself, so parts are joined again up to the stated length.
    """
    end = END.encode()
    parts = iter(parts)
    left = b""
    while True:
        head = left.lstrip(b"\r\n") or next(parts, None)
        if head is None:
            return
        left = b""
        if not head.strip(b"\r\n"):
            continue
        headers = dict(line.split(": ", 1) for line in head.decode().strip("\r\n").split("\r\n")[1:])
        length, block, size = int(headers["Content-Length"]), [next(parts, b"")], 0
        size = len(block[0])
        while size < length:
            block += [end, next(parts, b"")]
            size += len(end) + len(block[-1])
        joined = b"".join(block)
        left = joined[length:]
        yield headers, joined[:length]


def read_archives(spark, folder: str) -> DataFrame:
    """Every record's index entry and ``payload`` (null for a revisit), from the file or folder ``folder``.

    ``file`` and ``record``, a record's place in its file from 0, find it again: see ``fetch``.
    A payload that doesn't have the size and digest stated in its record raises a ValueError.
    """

    def parse(batches):
        rows, size, file, record = [], 0, None, -1

        def parts():
            nonlocal file, record
            for batch in batches:
                for value, path in zip(batch["value"], batch["file"], strict=True):
                    if path != file:
                        file, record = path, -1
                    yield value.encode()

        for headers, block in records(parts()):
            record += 1
            http, _, payload = block.partition(END.encode())
            page = lambda name: int(headers[name].removeprefix("<urn:page:").rstrip(">"))
            stored = headers["WARC-Type"] == "response"
            length, digest = int(http.rsplit(b": ", 1)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if stored and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
                raise ValueError(f"record {record} of {file} is damaged")
            rows.append((
                headers["WARC-Target-URI"], headers["WARC-Date"], page("WARC-Record-ID"), length, digest, headers["WARC-Type"],
                None if stored else page("WARC-Refers-To"), file, record, payload.decode() if stored else None,
            ))
            size += len(block)
            if size > 1 << 24:
                yield frame(rows)
                rows, size = [], 0
        if rows:
            yield frame(rows)

    names = ["url", *(c.split()[0] for c in ENTRY.split(", ")[1:]), "payload"]
    frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
    lines = spark.read.option("lineSep", END).text(folder).select("value", F.col("_metadata.file_path").alias("file"))
    return lines.mapInPandas(parse, ENTRY.replace("url_key", "url") + ", payload string")


def fetch(spark, file: str, record: int) -> DataFrame:
    """The one record at a place given by the index, read from its file alone."""
    return read_archives(spark, file).where(F.col("record") == record)


def merge(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row out costs one comparison per level.

    ``tree[1:]`` holds the loser of each match and ``tree[0]`` the winner; run ``i`` enters
    at leaf ``i + k``. An exhausted run loses against every row.
    """
    k = len(runs)
    at = [0] * k
    head = lambda i: (at[i] >= len(runs[i]), runs[i][at[i]] if at[i] < len(runs[i]) else (), i)
    tree, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], tree[node] = (a, b) if head(a) <= head(b) else (b, a)
    champion = winners[1] if k else 0
    while k and at[champion] < len(runs[champion]):
        yield runs[champion][at[champion]]
        at[champion] += 1
        node = (champion + k) // 2
        while node:
            if head(tree[node]) < head(champion):
                champion, tree[node] = tree[node], champion
            node //= 2


def capture_index(entries: DataFrame) -> DataFrame:
    """``entries`` as one history ordered by URL key, capture time and page id, range by range."""
    order = [c.split()[0] for c in ENTRY.split(", ")]

    def sort_run(batches):
        for batch in batches:
            yield batch.sort_values(order[:3], kind="stable").assign(run=uuid.uuid4().int >> 66, place=range(len(batch)))

    runs = checkpointed(entries.select(*order).mapInPandas(sort_run, f"{ENTRY}, run long, place long"))

    def merge_runs(batches):
        rows = pd.concat([*batches, pd.DataFrame(columns=[*order, "run"])])
        sorted_runs = [list(r[order].astype(object).itertuples(index=False, name=None)) for _, r in rows.groupby("run")]
        keyed = [[(r[:3], r) for r in run] for run in sorted_runs]
        out = pd.DataFrame([r for _, r in merge(keyed)], columns=order)
        yield out.astype({"page_id": "int64", "payload_bytes": "int64", "refers_to": "Int64", "record": "int64"})

    ranges = max(1, -(-runs.count() // RANGE_ROWS))
    dealt = runs.repartitionByRange(ranges, *order[:3]).sortWithinPartitions("run", "place")
    return dealt.select(*order, "run").mapInPandas(merge_runs, ENTRY)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new WARC archives in the shared folder, read them back and index them.

    Returns the columns of ``ENTRY`` for every page, in global order. Null html is an empty
    payload and a null url an empty one. Page ids must be distinct whole numbers.
    """
    folder = f"{shared_folder(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    found = read_archives(pages.sparkSession, folder)
    return capture_index(found.withColumn("url_key", url_key(F.col("url"))))
