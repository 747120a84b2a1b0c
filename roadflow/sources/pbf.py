"""Road maps in OpenStreetMap's binary format (.osm.pbf).

A file is a chain of blocks: a header with the length of what follows, then up
to 8,000 compressed elements. The Spark data source ``osm_pbf`` reads it in byte
ranges. Each task looks for the first block that begins in its range and reads on
from there, so nothing has to walk through the whole file first.

    spark.dataSource.register(OsmPbf)
    spark.read.format("osm_pbf").option("element", "ways").load("region.osm.pbf")
"""

from __future__ import annotations

import lzma
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RANGE_BYTES = 32 << 20
MOST_ELEMENTS = 8_000
SCHEMAS = {
    "nodes": "node_id long, latitude double, longitude double, version int",
    "ways": "way_id long, node_ids array<long>, tags map<string, string>",
}
_FEATURES = {"OsmSchema-V0.6", "DenseNodes"}
#: How the header of every data block begins: field 1, seven letters.
_DATA_BLOCK = b"\x0a\x07OSMData"
#: Coordinates are written in units of this many billionths of a degree unless a block says otherwise.
_GRANULARITY = 100


# Messages are fields of a number and a value: an integer in groups of 7 bits, or bytes with their length.


def _integers(data: bytes) -> np.ndarray:
    """All variable-length integers of ``data``, unsigned."""
    octets = np.frombuffer(data, np.uint8)
    if not len(octets):
        return np.zeros(0, np.uint64)
    ends = np.flatnonzero(octets < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(octets)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((octets & 127).astype(np.uint64) << (7 * place).astype(np.uint64), starts)


def _signed(numbers: np.ndarray) -> np.ndarray:
    """Signed integers that were stored as 0, -1, 1, -2, ..."""
    return (numbers >> np.uint64(1)).view(np.int64) ^ -(numbers & np.uint64(1)).view(np.int64)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    at, end = 0, len(message)

    def integer() -> int:
        nonlocal at
        value = shift = 0
        while True:
            octet = message[at]
            at += 1
            value |= (octet & 127) << shift
            shift += 7
            if octet < 128:
                return value

    while at < end:
        number, kind = divmod(integer(), 8)
        if kind == 0:
            yield number, integer()
        else:
            size = {1: 8, 5: 4}.get(kind) or integer()
            yield number, message[at:at + size]
            at += size


def _positions(values: np.ndarray, offset: int, granularity: int) -> np.ndarray:
    return (offset + granularity * values) / 1e9


def _as_signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


class _Block:
    """The elements of one decompressed data block."""

    def __init__(self, message: bytes) -> None:
        self._groups, strings = [], b""
        self._granularity, self._latitude, self._longitude = _GRANULARITY, 0, 0
        for number, value in _fields(message):
            match number:
                case 1: strings = value
                case 2: self._groups.append(value)
                case 17: self._granularity = value
                case 19: self._latitude = _as_signed(value)
                case 20: self._longitude = _as_signed(value)
        self._strings = [s.decode("utf-8", "replace") for _, s in _fields(strings)]

    def nodes(self) -> pa.RecordBatch:
        ids, lats, lons, versions = ([np.zeros(0, np.int64)] for _ in range(4))
        for group in self._groups:
            for number, value in _fields(group):
                if number == 1:
                    node = dict(_fields(value))
                    info = dict(_fields(node.get(4, b"")))
                    one = _signed(np.array([node[1], node[8], node[9]], np.uint64))
                    found = *np.split(one, 3), np.array([_as_signed(info.get(1, (1 << 64) - 1))])
                elif number == 2:
                    dense = dict(_fields(value))
                    found = tuple(np.cumsum(_signed(_integers(dense.get(n, b"")))) for n in (1, 8, 9))
                    version = _integers(dict(_fields(dense.get(5, b""))).get(1, b"")).view(np.int64)
                    found += (version if len(version) else np.full(len(found[0]), -1),)
                else:
                    continue
                for column, part in zip((ids, lats, lons, versions), found, strict=True):
                    column.append(part)
        version = np.concatenate(versions)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(ids)),
             pa.array(_positions(np.concatenate(lats), self._latitude, self._granularity)),
             pa.array(_positions(np.concatenate(lons), self._longitude, self._granularity)),
             pa.array(version.astype(np.int32), mask=version < 0)], ["node_id", "latitude", "longitude", "version"])

    def ways(self) -> pa.RecordBatch:
        ids, refs, tags = [], [], []
        for group in self._groups:
            for number, value in _fields(group):
                if number == 3:
                    way = dict(_fields(value))
                    ids.append(_as_signed(way[1]))
                    refs.append(np.cumsum(_signed(_integers(way.get(8, b"")))))
                    tags.append([(self._strings[k], self._strings[v]) for k, v in
                                 zip(_integers(way.get(2, b"")), _integers(way.get(3, b"")), strict=True)])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(refs, pa.list_(pa.int64())),
             pa.array(tags, pa.map_(pa.string(), pa.string()))], ["way_id", "node_ids", "tags"])


def _decompressed(blob: bytes) -> bytes:
    for number, value in _fields(blob):
        if number == 1:
            return value
        if number in (3, 4):
            return (zlib if number == 3 else lzma).decompress(value)
        if number in (5, 6, 7):
            raise ValueError("the map file uses a compression other than zlib or LZMA")
    return b""


def _open(path: str):
    """The file system and the path on it; plain paths are local."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _header_at(file: BinaryIO, at: int, size: int) -> tuple[bytes, int, int] | None:
    """Type of the block that begins at ``at``, and where its content begins and ends."""
    file.seek(at)
    length = int.from_bytes(file.read(4), "big")
    if not 0 < length < 1 << 16:
        return None
    try:
        header = dict(_fields(file.read(length)))
        begin = at + 4 + length
        return (header[1], begin, begin + header[3]) if begin + header[3] <= size else None
    except (IndexError, KeyError, TypeError):
        return None


def _first_block(file: BinaryIO, start: int, end: int, size: int) -> int:
    """Where the first data block that begins in the range does so, or ``end``.

    Compressed bytes can look like a header by chance, so another block or the
    end of the file must follow where a candidate ends.
    """
    if start == 0:
        return 0
    at = start
    while at < end:
        file.seek(at)
        # A header that begins in this window may end behind it.
        window = file.read(min(1 << 20, end - at) + 4 + len(_DATA_BLOCK))
        found = window.find(_DATA_BLOCK, 4)
        while found >= 0:
            begin = at + found - 4
            header = _header_at(file, begin, size)
            if begin < end and header and (header[2] == size or _header_at(file, header[2], size)):
                return begin
            found = window.find(_DATA_BLOCK, found + 1)
        at += 1 << 20
    return end


@dataclass
class _Range(InputPartition):
    start: int
    end: int


class _Reader(DataSourceReader):
    def __init__(self, path: str, element: str, range_bytes: int) -> None:
        self._path, self._element, self._range_bytes = path, element, range_bytes

    def partitions(self) -> list[_Range]:
        system, path = _open(self._path)
        size = system.get_file_info(path).size
        return [_Range(at, min(at + self._range_bytes, size)) for at in range(0, size, self._range_bytes)]

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        system, path = _open(self._path)
        with system.open_input_file(path) as file:
            size = file.size()
            at = _first_block(file, partition.start, partition.end, size)
            while at < partition.end:
                header = _header_at(file, at, size)
                if header is None:
                    raise ValueError(f"no block of a map at byte {at} of {self._path}")
                kind, begin, at = header
                file.seek(begin)
                content = _decompressed(file.read(at - begin))
                if kind == b"OSMHeader":
                    unknown = {f.decode() for n, f in _fields(content) if n == 4} - _FEATURES
                    if unknown:
                        raise ValueError(f"the map file needs unknown features: {', '.join(sorted(unknown))}")
                elif kind == b"OSMData":
                    yield getattr(_Block(content), self._element)()


class OsmPbf(DataSource):
    """Nodes or ways (option ``element``) of a map file; ``range_bytes`` sets how much of it a task reads."""

    @classmethod
    def name(cls) -> str:
        return "osm_pbf"

    def schema(self) -> str:
        return SCHEMAS[self.options["element"]]

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"], self.options["element"], int(self.options.get("range_bytes", RANGE_BYTES)))


def read_map_extract_pbf(spark: SparkSession, path: str, tags: tuple[str, ...],
                         range_bytes: int = RANGE_BYTES) -> tuple[DataFrame, DataFrame]:
    """``(map_nodes, map_ways)`` from a binary map file; each of ``tags`` becomes a column of the ways."""
    spark.dataSource.register(OsmPbf)
    source = spark.read.format("osm_pbf").option("range_bytes", range_bytes)
    ways = source.option("element", "ways").load(path)
    return source.option("element", "nodes").load(path), ways.select(
        "way_id", "node_ids", *(F.col("tags")[t].alias(t) for t in tags))


# Writing


def _integer(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes((*out, value))


def _field(number: int, value: int | bytes) -> bytes:
    if isinstance(value, int):
        return _integer(number << 3) + _integer(value)
    return _integer(number << 3 | 2) + _integer(len(value)) + value


def _steps(values: list[int]) -> bytes:
    """Differences between consecutive numbers, stored as 0, -1, 1, -2, ..."""
    return b"".join(_integer((b - a) << 1 ^ (b - a) >> 63) for a, b in zip([0, *values], values))


def _block(kind: bytes, content: bytes) -> bytes:
    blob = _field(2, len(content)) + _field(3, zlib.compress(content))
    header = _field(1, kind) + _field(3, len(blob))
    return len(header).to_bytes(4, "big") + header + blob


def _node_block(rows: list[dict]) -> bytes:
    versions = b"".join(_integer(-1 if r["version"] is None else r["version"]) for r in rows)
    dense = _field(1, _steps([r["node_id"] for r in rows])) + _field(5, _field(1, versions)) + b"".join(
        _field(n, _steps([round(r[c] * 1e9 / _GRANULARITY) for r in rows])) for n, c in ((8, "latitude"), (9, "longitude")))
    return _block(b"OSMData", _field(1, _field(1, b"")) + _field(2, _field(2, dense)))


def _way_block(rows: list[dict]) -> bytes:
    strings, ways = {"": 0}, []
    for r in rows:
        tags = [(strings.setdefault(k, len(strings)), strings.setdefault(v, len(strings)))
                for k, v in r.items() if k not in ("way_id", "node_ids") and v is not None]
        ways.append(_field(3, _field(1, r["way_id"]) + b"".join(
            _field(n, b"".join(_integer(t[i]) for t in tags)) for i, n in enumerate((2, 3)))
            + _field(8, _steps([n for n in r["node_ids"] if n is not None]))))
    table = b"".join(_field(1, s.encode()) for s in strings)
    return _block(b"OSMData", _field(1, table) + _field(2, b"".join(ways)))


def write_map_extract_pbf(nodes: DataFrame, ways: DataFrame, path: str) -> None:
    """Write ``map_nodes`` and ``map_ways`` as one binary map file.

    Blocks are built by the tasks and appended one after another. Positions are
    rounded to 1e-7 degrees; null node references and null tags are left out.
    """

    def blocks_of(encode):
        def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, MOST_ELEMENTS):
                    block = encode(batch.slice(at, MOST_ELEMENTS).to_pylist())
                    yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])
        return of

    system, where = _open(path)
    system.create_dir(where.rpartition("/")[0])
    with system.open_output_stream(where) as file:
        file.write(_block(b"OSMHeader", b"".join(_field(4, f.encode()) for f in sorted(_FEATURES))))
        for rows, encode in ((nodes, _node_block), (ways, _way_block)):
            for row in rows.mapInArrow(blocks_of(encode), "block binary").toLocalIterator():
                file.write(row["block"])
