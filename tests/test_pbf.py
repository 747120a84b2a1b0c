"""Binary map files: round trips, cuts at every place, and parts of the format that the writer doesn't use."""

from __future__ import annotations

import lzma

import pytest

from roadflow.sources import pbf

TAGS = ("name", "lanes")
NODES = [(5, 38.8, -77.5, 3), (-7, -0.0000001, 180.0, None), (2**40, 90.0, -180.0, 2**31 - 1), (6, 1.23456789, 0.0, 0)]
WAYS = [(1, [5, None, -7, 2**40, 5], 'a "<&>" é\x01', "2;3"), (-2, [], None, " "), (2**45, [6], "", None)]


@pytest.fixture
def tables(spark):
    return (spark.createDataFrame(NODES, "node_id long, latitude double, longitude double, version int"),
            spark.createDataFrame(WAYS, "way_id long, node_ids array<long>, name string, lanes string"))


def read(spark, path, **options):
    nodes, ways = pbf.read_map_extract_pbf(spark, str(path), TAGS, **options)
    return sorted(map(tuple, nodes.collect())), sorted(map(tuple, ways.collect()))


WANT = (sorted((i, round(lat, 7), lon, v) for i, lat, lon, v in NODES),
        sorted((i, [n for n in refs if n is not None], name, lanes) for i, refs, name, lanes in WAYS))


def test_round_trip_whatever_the_ranges(spark, tables, tmp_path, monkeypatch):
    path = tmp_path / "new folder" / "map.osm.pbf"
    pbf.write_map_extract_pbf(*tables, str(path))
    assert read(spark, path) == WANT
    size = path.stat().st_size
    for range_bytes in (size - 1, size // 3, 37):
        assert read(spark, f"file:{path}", range_bytes=range_bytes) == WANT


def test_every_range_finds_its_own_blocks(tmp_path):
    # Made up for the test: a block whose bytes hold the beginning of a header.
    trap = (20).to_bytes(4, "big") + b"\x0a\x07OSMData\x18\x05" + b"x" * 40
    blocks = [pbf._block(b"OSMHeader", b"")] + [
        (lambda header, blob: len(header).to_bytes(4, "big") + header + blob)(
            pbf._field(1, b"OSMData") + pbf._field(3, len(blob)), blob) for blob in (trap, trap * 2, b"")]
    data = b"".join(blocks)
    (tmp_path / "f").write_bytes(data)
    starts = [sum(map(len, blocks[:i])) for i in range(len(blocks))]
    with open(tmp_path / "f", "rb") as file:
        for cut in range(1, len(data)):
            want = min((s for s in starts if s >= cut), default=len(data))
            assert pbf._first_block(file, cut, len(data), len(data)) == want


def test_single_nodes_offsets_and_other_compression(spark, tmp_path):
    node = pbf._field(1, 3 << 1) + pbf._field(8, 10 << 1) + pbf._field(9, (4 << 1) - 1) + pbf._field(4, pbf._field(1, 9))
    content = pbf._field(1, b"") + pbf._field(2, pbf._field(1, node)) + pbf._field(17, 1000) + pbf._field(19, 10**9)
    blob = pbf._field(4, lzma.compress(content))
    header = pbf._field(1, b"OSMData") + pbf._field(3, len(blob))
    path = tmp_path / "map.pbf"
    path.write_bytes(pbf._block(b"OSMHeader", b"") + len(header).to_bytes(4, "big") + header + blob)
    assert read(spark, path) == ([(3, 1.00001, -0.000004, 9)], [])


def test_unknown_features_are_refused(spark, tmp_path):
    path = tmp_path / "map.pbf"
    path.write_bytes(pbf._block(b"OSMHeader", pbf._field(4, b"HistoricalInformation")))
    with pytest.raises(Exception, match="HistoricalInformation"):
        read(spark, path)
