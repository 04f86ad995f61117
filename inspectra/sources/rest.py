"""A Spark data source that pages inspection records out of a REST API, one window per partition.

``spark.read.format("inspection_api")`` plans one input partition per date
window, so executors fetch windows in parallel; ``max_windows_in_flight``
groups the windows into at most that many partitions, each fetching its
windows one after another, to respect the API's rate limit.  Each task
pages through its window with limit/offset requests, ordered by date and
establishment, and stops at an empty or short page.  A request that fails
does not fail the job: the window yields a single row carrying the error,
so the landing step can leave it pending and go on with the others.

The transport is pluggable: ``http`` (the default) sends GET requests with
the API's query parameters; ``files`` reads recorded responses from
``<path>/<window name>/<offset>.json`` and treats a missing file as an error,
which is how the source is tested without a network.

A filter on ``window_name`` (equality or ``IN``, e.g. the pending windows)
is pushed into the source, so only those windows are requested; ``register``
turns on ``spark.sql.python.filterPushdown.enabled``, which a source that
accepts filters requires.

``spark.readStream.format("inspection_api")`` streams complete windows as
they close: the offset is the end of the last window fetched, so a restart
from the checkpoint neither repeats nor skips a window.  There a failed request
fails the batch, which the next run tries again.

Options: ``url`` or ``path``, ``windows`` (names such as
``2024-01-01_2024-03-30.csv``, separated by commas, as the pending windows have them), ``page_size`` (default 1000), ``delay`` (seconds
between pages, default 0.5), ``timeout`` (seconds, default 30), ``transport``,
``max_windows_in_flight``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from inspectra.schema import FEED_COLUMNS

SOURCE_NAME = "inspection_api"
DATE_FIELD = "inspection_date"


def api_schema() -> StructType:
    return StructType(
        [
            StructField("window_name", StringType()),
            StructField("page_offset", LongType()),
            StructField("position", IntegerType()),
            StructField("error", StringType()),
        ]
        + [StructField(c, StringType()) for c in FEED_COLUMNS]
    )


class WindowPartition(InputPartition):
    """One or more windows fetched in turn by one task."""

    def __init__(self, windows: list[tuple[str, str]]):
        super().__init__(tuple(windows))
        self.windows = list(windows)


def window_name(start: str, end: str) -> str:
    return f"{start}_{end}.csv"


def window_spans(options: dict) -> list[tuple[str, str]]:
    """First and last day of each window named by the option ``windows``, in order."""
    names = [n.strip().removesuffix(".csv") for n in options["windows"].split(",") if n.strip()]
    return sorted({tuple(n.split("_")) for n in names})


def _fetch_http(options: dict, part: tuple[str, str], offset: int, limit: int) -> list:
    from urllib.parse import urlencode
    from urllib.request import urlopen

    start, end = part
    where = f"{DATE_FIELD} between '{start}T00:00:00' and '{end}T23:59:59'"
    query = urlencode({"$where": where, "$order": f"{DATE_FIELD}, camis", "$limit": limit, "$offset": offset})
    with urlopen(f"{options['url']}?{query}", timeout=float(options.get("timeout", 30))) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _fetch_files(options: dict, part: tuple[str, str], offset: int, limit: int) -> list:
    import os

    path = os.path.join(options["path"], window_name(*part), f"{offset}.json")
    if not os.path.exists(path):
        raise OSError(f"no response recorded at {path}")
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)


TRANSPORTS = {"http": _fetch_http, "files": _fetch_files}


class InspectionApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.only: set[str] | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and IN filters on ``window_name``; hand every other filter back."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and tuple(f.attribute) == ("window_name",):
                names = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.only = names if self.only is None else self.only & names
            else:
                yield f

    def partitions(self) -> list[WindowPartition]:
        spans = window_spans(self.options)
        if self.only is not None:
            spans = [w for w in spans if window_name(*w) in self.only]
        cap = int(self.options.get("max_windows_in_flight", 0)) or len(spans) or 1
        groups = [spans[i::cap] for i in range(min(cap, len(spans)))]
        return [WindowPartition(g) for g in groups] or [WindowPartition([])]

    def read(self, partition: WindowPartition) -> Iterator[tuple]:
        for span in partition.windows:
            yield from self._read_window(span)

    def _read_window(self, span: tuple[str, str]) -> Iterator[tuple]:
        fetch = TRANSPORTS[self.options.get("transport", "http")]
        limit = int(self.options.get("page_size", 1000))
        delay = float(self.options.get("delay", 0.5))
        name = window_name(*span)
        offset = 0
        while True:
            try:
                page = fetch(self.options, span, offset, limit)
                if not isinstance(page, list):
                    raise ValueError(f"page at offset {offset} is not a list of records")
            except Exception as exc:
                yield (name, offset, None, f"{type(exc).__name__}: {exc}", *([None] * len(FEED_COLUMNS)))
                return
            for i, rec in enumerate(page):
                values = [None if rec.get(c) is None else str(rec.get(c)) for c in FEED_COLUMNS]
                yield (name, offset, i, None, *values)
            if len(page) < limit:
                return
            offset += limit
            if delay:
                time.sleep(delay)


class InspectionApiSource(DataSource):
    """Records of the inspection API, one partition per date window."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> StructType:
        return api_schema()

    def reader(self, schema: StructType) -> InspectionApiReader:
        return InspectionApiReader(self.options)

    def streamReader(self, schema: StructType) -> InspectionApiStreamReader:
        return InspectionApiStreamReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("inspection_api")`` available in this session.

    Also enables filter pushdown for Python data sources in the session,
    which Spark requires of a source that accepts filters.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(InspectionApiSource)


class InspectionApiStreamReader(DataSourceStreamReader):
    """New windows as a stream: the offset is the end of the last window fetched.

    Each micro-batch takes the named windows after the committed offset, so a
    restart from the checkpoint neither repeats nor skips one.  Name only windows
    that are over.
    """

    def __init__(self, options: dict):
        self.batch = InspectionApiReader(options)
        self.options = dict(options)

    def _spans(self) -> list[tuple[str, str]]:
        return window_spans(self.options)

    def initialOffset(self) -> dict:
        return {"after": ""}

    def latestOffset(self) -> dict:
        spans = self._spans()
        return {"after": spans[-1][1] if spans else ""}

    def partitions(self, start: dict, end: dict) -> list[WindowPartition]:
        todo = [w for w in self._spans() if start["after"] < w[1] <= end["after"]]
        return [WindowPartition([w]) for w in todo]

    def read(self, partition: WindowPartition) -> Iterator[tuple]:
        for row in self.batch.read(partition):
            if row[3] is not None:
                raise RuntimeError(f"window {row[0]}: {row[3]}")
            yield row

    def commit(self, end: dict) -> None:
        return None
