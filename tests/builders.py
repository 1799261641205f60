"""Build small delivery tables inside a test (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

INCOMING = "/data/tap/incoming/"
FLOW_HEADER = (
    "Source Address,Destination Address,Application,Destination Port,Total Volume,"
    "Dest to Src Volume,Src to Dest Volume"
)
UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


class Deliveries:
    """Collects tap and lookup deliveries and writes them as the four tables."""

    def __init__(self):
        self.tap_files, self.tap_lines = [], []
        self.lookup_files, self.lookup_lines = [], []
        self._next_tap = 1000
        self._next_lookup = 9000

    def tap(self, name: str, lines: list[str], header: str | None = FLOW_HEADER, arrived: str = "2026-01-01T00:00:00",
            folder: str = INCOMING, size: int | None = None) -> int:
        file_id = self._next_tap
        self._next_tap += 1
        body = ([header] if header is not None else []) + lines
        byte_size = size if size is not None else len("\n".join(body).encode())
        self.tap_files.append((file_id, folder + name, name, header, byte_size, at(arrived)))
        for i, line in enumerate(lines):
            self.tap_lines.append((file_id, i + 2, line))
        return file_id

    def lookup(self, kind: str, header: str, lines: list[str], arrived: str = "2025-12-01T00:00:00") -> int:
        file_id = self._next_lookup
        self._next_lookup += 1
        name = "hosts.csv" if kind == "hosts" else "dest_app_map.csv"
        body = "\n".join([header] + lines)
        self.lookup_files.append((file_id, kind, "/data/lookups/" + name, name, header, len(body.encode()), at(arrived)))
        for i, line in enumerate(lines):
            self.lookup_lines.append((file_id, i + 2, line))
        return file_id

    def write(self, folder: str) -> str:
        os.makedirs(folder, exist_ok=True)
        ts = pa.timestamp("us", tz="UTC")
        tables = {
            "tap_files": (self.tap_files, [("file_id", pa.int64()), ("path", pa.string()), ("file_name", pa.string()),
                                           ("header", pa.string()), ("byte_size", pa.int64()), ("arrived_at", ts)]),
            "tap_lines": (self.tap_lines, [("file_id", pa.int64()), ("line_no", pa.int32()), ("line", pa.string())]),
            "lookup_files": (self.lookup_files, [("file_id", pa.int64()), ("kind", pa.string()), ("path", pa.string()),
                                                 ("file_name", pa.string()), ("header", pa.string()),
                                                 ("byte_size", pa.int64()), ("arrived_at", ts)]),
            "lookup_lines": (self.lookup_lines, [("file_id", pa.int64()), ("line_no", pa.int32()), ("line", pa.string())]),
        }
        for name, (rows, fields) in tables.items():
            schema = pa.schema(fields)
            columns = list(zip(*rows)) if rows else [[] for _ in fields]
            arrays = [pa.array(list(col), type=f[1]) for col, f in zip(columns, fields)]
            pq.write_table(pa.Table.from_arrays(arrays, schema=schema), os.path.join(folder, f"{name}.parquet"))
        return folder
