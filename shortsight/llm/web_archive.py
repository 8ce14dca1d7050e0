"""Web pages as WARC archives, and one index over all of them in order of URL and time.

Spark writes the archives as text files whose line separator is the end of a record, so a task
that runs again replaces its own file and any store will do. A payload that other records hold too
is written once; the others are revisits that refer to it.

Reading an archive gives a run of captures sorted by URL key and time. The runs are cut at common
places, and every range of keys is put together by a k-way merge with a loser tree: each step
takes the first capture of all runs and replays only the matches of the run it came from.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, shuffles_deleted, store
from shortsight.session import new_run_folder

ARCHIVE_BYTES = 24 << 20
#: Shorter payloads are always written in full: a revisit would save nothing.
REVISIT_BYTES = 1000
#: Captures that are merged in one task, about.
RANGE_CAPTURES = 100_000
#: Captures looked at to find where ranges begin, for each range.
SAMPLED_PER_RANGE = 50

_END = "\r\n"
_PAGE = "urn:x-page:"

CAPTURE_SCHEMA = ("url_key string, captured_at string, page_id bigint, url string, record_type string, "
                  "payload_bytes bigint, payload_digest string, refers_to bigint, intact boolean, archive string, "
                  "record_start bigint, record_bytes bigint")
_CAPTURE = pa.schema([
    ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("refers_to", pa.int64()), ("intact", pa.bool_()), ("archive", pa.string()), ("record_start", pa.int64()),
    ("record_bytes", pa.int64())])


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a WARC record for each row of ``pages`` (page_id, url, html and, if present, captured_at).

    The payload is the html in UTF-8, empty for NULL. Of the rows with equal payloads of at least
    ``REVISIT_BYTES`` that with the largest page_id is the response (all that repeat it, too); the
    others revisit it. Pages without a capture time get that of this call. Other columns are
    not archived.
    """
    now = F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    time = now if "captured_at" not in pages.columns else F.coalesce(
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), now)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), time.alias("time"))
    rows = rows.withColumn("size", F.octet_length("html")).withColumn("digest", F.sha1("html"))

    # Only ids and digests are compared. Copies are dealt over several tasks by their page_id, so a
    # payload that a large share of all pages has does not end in one.
    part = F.pmod(F.xxhash64("page_id"), F.lit(32))
    long = rows.where(F.col("size") >= REVISIT_BYTES).select("page_id", "digest", part.alias("part"))
    shared = long.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where(
        "n > 1").select("digest", "first", F.explode(F.expr("sequence(0L, 31L)")).alias("part"))
    key = F.concat_ws(" ", "digest", "page_id")
    revisits = long.join(shared, ["digest", "part"]).where("not page_id <=> first").select(
        key.alias("key"), "first").distinct()

    total = rows.agg(F.sum("size")).first()[0] or 0
    # With fewer parts than Spark's own shuffles have, the join would move all pages again.
    archives = max(total // archive_bytes + 1, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Both sides are dealt alike, so the join moves no page a second time.
    placed = rows.withColumn("key", key).repartition(archives, "key").join(
        revisits.repartition(archives, "key").hint("shuffle_hash"), "key", "left")
    is_revisit = F.col("first").isNotNull()

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit(_END))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"),
                    line("Content-Length", F.col("size").cast("string")), F.lit(_END))
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"), line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(f"<{_PAGE}"), page_id, F.lit(">")), line("WARC-Date", F.col("time")),
        # White space and control characters would end the header line.
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(is_revisit, F.concat(
            line("WARC-Refers-To", F.lit(f"<{_PAGE}"), F.col("first").cast("string"), F.lit(">")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(_END))
    record = F.concat(header, http, F.when(is_revisit, "").otherwise(F.col("html")))
    with shuffles_deleted(pages.sparkSession):
        placed.select(record.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(folder)


def url_key(url: str | None) -> str:
    """The URL with its host turned round, so that a site's pages sort together:
    ``http://www.Example.org/a?b`` becomes ``org,example)/a?b``."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # no URL by the rules
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def read_records(content: bytes, archive: str) -> Iterator[dict]:
    """The captures of one unpacked archive, in the order of its records."""
    at, ends = 0, _END.encode() * 2

    def fields(start: int, stop: int) -> dict[str, str]:
        lines = content[start:stop].decode().split(_END)[1:]
        return dict(x.split(": ", 1) for x in lines)

    def page(reference: str | None) -> int | None:
        number = (reference or "").strip("<>").removeprefix(_PAGE)
        return int(number) if number else None

    while at < len(content):
        body = content.index(ends, at) + len(ends)
        header = fields(at, body - len(ends))
        stop = body + int(header["Content-Length"])
        payload = content.index(ends, body) + len(ends)
        digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
        url = header.get("WARC-Target-URI")
        revisit = header["WARC-Type"] == "revisit"
        yield {"url_key": url_key(url), "captured_at": header["WARC-Date"], "page_id": page(header["WARC-Record-ID"]),
               "url": url, "record_type": header["WARC-Type"],
               "payload_bytes": int(fields(body, payload - len(ends))["Content-Length"]), "payload_digest": digest,
               "refers_to": page(header.get("WARC-Refers-To")),
               "intact": revisit or sha1(memoryview(content)[payload:stop]).hexdigest() == digest,
               "archive": archive, "record_start": at, "record_bytes": stop - at}
        at = stop + len(ends)


def merge_order(runs: Sequence[Sequence]) -> list[tuple[int, int]]:
    """The (run, place) of all items of sorted ``runs``, in one ascending order.

    ``losers[n]`` is the run that lost the match at inner node n of a tournament over all runs.
    After the winner's item is taken, only the matches on its way up are played again.
    """
    k = len(runs)
    losers: list[int | None] = [None] * k
    place = [0] * k
    heads = [(0, run[0], i) if len(run) else (1,) for i, run in enumerate(runs)]  # (1,): at its end

    def play(run: int) -> int | None:
        node = (run + k) >> 1
        while node:
            other = losers[node]
            if other is None:  # the first to come here waits for its opponent
                losers[node] = run
                return None
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node >>= 1
        return run

    winner = None
    for run in range(k):
        winner = play(run)
    out = []
    while winner is not None and heads[winner][0] == 0:
        out.append((winner, place[winner]))
        place[winner] += 1
        own = runs[winner]
        heads[winner] = (0, own[place[winner]], winner) if place[winner] < len(own) else (1,)
        winner = play(winner)
    return out


def _keys(captures: pa.Table | pa.RecordBatch) -> list[tuple]:
    """What captures are ordered by; archive and place make each one different."""
    url, time, page, archive, start = (captures.column(c).to_pylist() for c in (
        "url_key", "captured_at", "page_id", "archive", "record_start"))
    return list(zip(url, time, (-1 << 63 if p is None else p for p in page), archive, start, strict=True))


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archive below ``folder``: its captures, sorted by URL key and time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(batch.column(c) for c in ("path", "content")), strict=True):
                archive = path.as_py().rsplit("/", 1)[-1]
                found = pa.RecordBatch.from_pylist(list(read_records(gzip.decompress(content.as_py()), archive)), _CAPTURE)
                order = [k for _, k in sorted(zip(_keys(found), range(len(found)), strict=True))]
                yield _one_row([], found.take(pa.array(order, pa.int64())))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(read, f"captures array<struct<{_struct()}>>")


def _struct() -> str:
    return ", ".join(x.replace(" ", ": ") for x in CAPTURE_SCHEMA.split(", "))


def _one_row(first: list[tuple[str, pa.Array]], captures: pa.RecordBatch) -> pa.RecordBatch:
    """``captures`` as one list, behind the given one-row columns."""
    held = pa.ListArray.from_arrays(pa.array([0, len(captures)], pa.int32()), captures.to_struct_array())
    return pa.RecordBatch.from_arrays([*(a for _, a in first), held], [*(n for n, _ in first), "captures"])


def merge_runs(runs: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """The captures of all ``runs`` in one order: by ``key_range``, then ``place`` in it.

    URL keys may be very unequal in number of captures, so ranges also begin within the history of
    one URL. A sample of the captures decides where; it affects the size of ranges only.
    """
    spark = runs.sparkSession
    total = runs.agg(F.sum(F.size("captures"))).first()[0] or 0
    ranges = total // range_captures + 1
    borders: list[tuple] = []
    if ranges > 1:
        sample = runs.select(F.inline("captures")).select(*_CAPTURE.names[:3], "archive", "record_start").orderBy(
            F.xxhash64("archive", "record_start")).limit(ranges * SAMPLED_PER_RANGE)
        keys = sorted(_keys(sample.toArrow()))
        borders = [keys[k * len(keys) // ranges] for k in range(1, ranges)]
    shared = spark.sparkContext.broadcast(borders)  # a few short texts for each range

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("captures"):
                own = pa.RecordBatch.from_struct_array(run.values)
                keys = _keys(own)
                at = [0, *(bisect_left(keys, border) for border in shared.value), len(keys)]
                for k, (first, last) in enumerate(zip(at, at[1:], strict=False)):
                    if first < last:
                        yield _one_row([("key_range", pa.array([k], pa.int32()))], own.slice(first, last - first))

    def merge(group: pa.Table) -> pa.Table:
        own = [pa.Table.from_batches([pa.RecordBatch.from_struct_array(run.values)])
               for run in group.column("captures")]
        begin = [0]
        for run in own:
            begin.append(begin[-1] + len(run))
        order = [begin[run] + place for run, place in merge_order([_keys(run) for run in own])]
        merged = pa.concat_tables(own).take(pa.array(order, pa.int64()))
        merged = merged.add_column(0, "place", pa.array(range(len(merged)), pa.int64()))
        key_range = group.column("key_range")[0].as_py()
        return merged.add_column(0, "key_range", pa.array([key_range] * len(merged), pa.int32()))

    return runs.mapInArrow(cut, f"key_range int, captures array<struct<{_struct()}>>").groupBy(
        "key_range").applyInArrow(merge, f"key_range int, place bigint, {CAPTURE_SCHEMA}")


def capture_index(spark: SparkSession, folder: str, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """The index of all archives below ``folder``: for each record its URL, time, page, payload size and
    digest, type, the page it refers to, whether the stored payload has its digest, and where it lies in
    the unpacked archive.
    Sorted by ``key_range`` and ``place``, the captures of each URL follow one another in time."""
    return merge_runs(store(capture_runs(spark, folder), "capture-runs"), range_captures)


def run_web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and list them as read back: page_id, payload_bytes, payload_digest, record_type,
    refers_to."""
    folder = new_run_folder(spark, "web-archive")
    write_archives(read_table(spark, source_dir, "pages"), folder)
    index = store(capture_index(spark, folder), "capture-index")
    damaged = index.where("not intact").count()
    if damaged:
        raise ValueError(f"{damaged} records of {folder} do not hold the payload they name")
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
