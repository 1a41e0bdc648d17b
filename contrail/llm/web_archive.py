"""Web captures as WARC files, and their history in the order of URLs and times.

Spark writes the files as text with the record end as its line separator, and
reads them back with the record start as separator. Files are gzipped, one for
each writing task. A record starts with the version line and its id; ids begin
with the archive's own UUID, which no captured page can hold by chance.

A page whose content was captured before is a revisit: its record keeps the
HTTP header, and refers to the capture that holds the content.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.heavy_keys import with_group_values
from contrail.llm.scratch import Scratch

LINE = "\r\n"
BLANK = LINE + LINE
START = "WARC/1.1" + LINE + "WARC-Record-ID: <urn:uuid:{archive}#"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures that one merge task holds, and the columns of a capture, those it is sorted by first.
MERGED_TOGETHER = 250_000
CAPTURE = ["url_key", "captured_at", "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base 32: five hex digits make four characters."""
    digits = F.sha1(data.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null; line breaks in the value are escaped."""
    plain = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), plain, F.lit(LINE)), F.lit(""))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  time_col: str | None = None) -> str:
    """Write a record for each row of ``pages`` to a new archive below ``folder``; returns its path.

    Of pages with equal content, the one with the smallest id is a response and
    the others are revisits of it. ``time_col`` is when a page was captured; by
    default, now.

    Defined cases: a null text is an empty page; pages without an id are
    responses unless a page with an id has their content; rows that repeat the
    smallest id of a content are responses all; null URLs and times have no
    header line; other columns are not read.
    """
    archive = str(uuid.uuid4())
    time = F.col(time_col) if time_col else F.current_timestamp()
    html = F.coalesce(F.col(html_col), F.lit(""))
    captured = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("time"), base32_sha1(html).alias("digest"))
    known = with_group_values(captured, ["digest"], {"first": F.min("page_id")})
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("html"), F.lit(BLANK))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(START.format(archive=archive)), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">" + LINE),
        F.when(revisit, F.lit(f"WARC-Type: revisit{LINE}WARC-Profile: {PROFILE}{LINE}"))
        .otherwise(F.lit(f"WARC-Type: response{LINE}")),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<urn:uuid:{archive}#"), F.col("first"), F.lit(">")))),
        _header("WARC-Target-URI", F.col("url")), _header("WARC-Date", F.col("time")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}Content-Length: "), F.octet_length(block),
        F.lit(BLANK), block)
    path = f"{folder.rstrip('/')}/{archive}"
    known.select(record).write.options(lineSep=BLANK, compression="gzip").text(path)
    return path


def _field(name: str) -> Column:
    """The value of a header line, null where the record has none."""
    return F.nullif(F.regexp_extract("head", rf"(?m)^{name}: (.*?)\r?$", 1), F.lit(""))


def url_key(url: Column) -> Column:
    """A URL for sorting: the host's labels from last to first, then the path; a null URL comes first."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://", "")
    host = F.regexp_extract(bare, r"^[^/?#]*", 0)
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.coalesce(F.concat(labels, F.lit(")"), F.substring(bare, F.length(host) + 1, F.length(bare))), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The captures of an archive that ``write_archive`` wrote, with the ``html`` of responses.

    Fails if a content doesn't match the digest in its header.
    """
    archive = path.rstrip("/").rsplit("/", 1)[-1]
    # What lies between two record starts: the rest of the headers, the block and the record end.
    found = spark.read.option("lineSep", START.format(archive=archive)).text(path).where("value <> ''")
    apart = found.select(F.substring_index("value", BLANK, 1).alias("head"), "value")
    block = F.substring(F.col("value"), F.length("head") + 5, F.length("value") - F.length("head") - 8)
    apart = apart.select("head", block.alias("block"))
    http = F.substring_index("block", BLANK, 1)
    read = apart.select(
        F.nullif(F.substring_index("head", ">", 1), F.lit("")).cast("long").alias("page_id"),
        _field("WARC-Target-URI").alias("url"), F.to_timestamp(_field("WARC-Date")).alias("captured_at"),
        _field("WARC-Type").alias("record_type"), F.substring(_field("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        F.regexp_extract(http, r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.regexp_extract(_field("WARC-Refers-To"), r"#(-?\d+)>", 1).cast("long").alias("refers_to"),
        F.substring(F.col("block"), F.length(http) + 5, F.length("block")).alias("content"))
    whole = (F.col("record_type") == "revisit") | (base32_sha1(F.col("content")) == F.col("payload_digest"))
    html = F.when(F.col("record_type") == "response", F.when(whole, F.col("content")).otherwise(
        F.raise_error(F.concat(F.lit("content of a record doesn't match its digest: page "), F.col("page_id")))))
    return read.select(url_key(F.col("url")).alias("url_key"), *CAPTURE[1:], html.alias("html"))


class LoserTree:
    """The least head among sorted runs, found by one comparison for each level of the tree.

    Inner nodes keep the run that lost there, and ``winner`` the one that never did.
    """

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        one, two = self.heads[a], self.heads[b]
        return two is None or (one is not None and one <= two)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            other = self.losers[node]
            if other < 0:  # still building: wait here for the other side
                self.losers[node] = run
                return
            if self._beats(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self._play(run)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range of captures; each run's rows come in order, one run after another."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    run = table.column("run").to_pylist()
    keys = list(zip(table.column("url_key").to_pylist(),
                    *(((v is not None, v or 0) for v in table.column(c).cast(pa.int64()).to_pylist())
                      for c in ("captured_at", "page_id")), range(len(run))))
    starts = [i for i in range(len(run)) if not i or run[i] != run[i - 1]] + [len(run)]
    order = [key[-1] for key in LoserTree([iter(keys[a:b]) for a, b in zip(starts, starts[1:])])]
    yield from table.select(CAPTURE).take(pa.array(order)).combine_chunks().to_batches()


def capture_history(captures: DataFrame, together: int = MERGED_TOGETHER) -> DataFrame:
    """``captures`` in the order of URL key, time and page id, with ``place``, their order over all.

    Every task sorts the captures it read into a run. Runs are then cut at the
    same keys, and each range is merged from all runs by a task of its own. Cuts
    may fall within a URL, so one with very many captures is shared out as well.
    Null times and ids come first; repeated rows stay.
    """
    scratch = Scratch(captures.sparkSession, "captures")
    order = CAPTURE[:3]
    runs = scratch.save(captures.select(*CAPTURE).sortWithinPartitions(*order)
                        .withColumn("at", F.monotonically_increasing_id())
                        .withColumn("run", F.shiftright("at", 33)))
    ranges = max(1, -(-runs.count() // together))
    cut = runs.repartitionByRange(ranges, *order).sortWithinPartitions("at")
    merged = cut.select("run", *CAPTURE).mapInArrow(_merge, runs.select(*CAPTURE).schema)
    return scratch.save(merged.withColumn("place", F.monotonically_increasing_id()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to an archive and read back: what each record holds or refers to."""
    folder = Scratch(spark, "web-archive").root
    path = write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return capture_history(read_archive(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
