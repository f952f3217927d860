"""Parallel readers for the live source systems. Each pushes its cursor or filters down to the source."""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.scratch import materialize
from tiffin.operators.unions import union_all

# Takes an endpoint name and query parameters, and returns the response body as JSON array text.
Transport = Callable[[str, Mapping[str, object]], str]

_ARRAY_START = re.compile(r"\s*\[\s*")
_SEPARATOR = re.compile(r"\s*,?\s*")


@dataclass(frozen=True)
class Connector:
    """A Spark data source, such as a document store, and its options. `name_option` is the option that selects a table.

    `names` maps warehouse table names to source table names where they differ. Filters on the result are pushed down
    to the source where the connector supports it.
    """

    source_format: str
    name_option: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, **more: object) -> DataFrame:
        options = {**self.options, self.name_option: self.names.get(name, name), **more}
        return spark.read.format(self.source_format).options(**options).load()

    def read_after(
        self, spark: SparkSession, name: str, last_id: int, connections: int = 16
    ) -> DataFrame:
        """Read rows with `id` greater than `last_id`. JDBC reads are partitioned into one id range per connection."""
        df = self.read(spark, name).where(F.col("id") > last_id)
        if self.source_format != "jdbc":
            return df
        table = self.names.get(name, name)
        bounds_query = f"(SELECT MIN(id) AS first_id, MAX(id) AS last_id FROM {table} WHERE id > {int(last_id)}) bounds"
        min_id, max_id = self.read(spark, bounds_query).first()
        if min_id is None:
            return df.limit(0)
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id + 1,
            "numPartitions": connections,
        }
        return self.read(spark, name, **partition_options).where(
            F.col("id").between(min_id, max_id)
        )


def jdbc(url: str, names: Mapping[str, str] | None = None, **options: str) -> Connector:
    """Create a JDBC connector. Sets a fetch size because some drivers otherwise buffer a whole partition in memory."""
    defaults = {"url": url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
    return Connector("jdbc", "dbtable", defaults | options, names or {})


def http_transport(
    base_url: str, headers: Mapping[str, str] | None = None, timeout: float = 60
) -> Transport:
    """Create a transport for `GET <base_url>/<listing>?<parameters>`. Failed requests rely on Spark task retries."""

    def get(listing: str, parameters: Mapping[str, object]) -> str:
        request = Request(
            f"{base_url.rstrip('/')}/{listing}?{urlencode(parameters)}",
            headers=dict(headers or {}),
        )
        with urlopen(request, timeout=timeout) as response:
            return response.read().decode()

    return get


@dataclass(frozen=True)
class PagedService:
    """Reader for an API with limit/offset pagination. The API may return fewer than `page_size` records per page."""

    transport: Transport
    page_size: int = 50
    connections: int = 16

    def read(
        self, spark: SparkSession, listing: str, **parameters: object
    ) -> DataFrame:
        """Read every record from the `listing` endpoint as a zero-based `position` and a raw JSON `payload`.

        Non-None `parameters`, such as a sort field or a date range, are sent with every request. The API reports no
        total count, so executors fetch pages in rounds, each doubling the total offset range. Only an empty page marks
        the end of the data: after a partial page, the rest of its range is requested. Each round is materialized
        immediately, so later actions do not refetch pages.
        """
        transport = self.transport
        page_size = self.page_size
        query_params = {
            name: value for name, value in parameters.items() if value is not None
        }

        def split_json_array(response: str) -> Iterator[str]:
            """Yield each array element's raw JSON text, since re-serializing it would lose numeric precision."""
            array_start = _ARRAY_START.match(response)
            if not array_start:
                raise ValueError(
                    f"the listing {listing} did not answer with a JSON array"
                )
            decoder = json.JSONDecoder()
            start = array_start.end()
            while not response.startswith("]", start):
                end = decoder.raw_decode(response, start)[1]
                yield response[start:end]
                start = _SEPARATOR.match(response, end).end()

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page_start in (
                page_start
                for batch in batches
                for page_start in batch["id"].to_pylist()
            ):
                offset = page_start
                while remaining := page_start + page_size - offset:
                    page = list(
                        split_json_array(
                            transport(
                                listing,
                                {**query_params, "limit": remaining, "offset": offset},
                            )
                        )
                    )[:remaining]
                    if not page:
                        return
                    yield pa.record_batch(
                        {"position": range(offset, offset + len(page)), "payload": page}
                    )
                    offset += len(page)

        chunks, start, end = [], 0, page_size * self.connections
        while True:
            offsets = spark.range(start, end, page_size, self.connections)
            chunks.append(
                materialize(
                    offsets.mapInArrow(fetch_pages, "position bigint, payload string")
                )
            )
            if chunks[-1].count < end - start:
                return union_all(chunk.rows for chunk in chunks)
            start, end = end, 2 * end
