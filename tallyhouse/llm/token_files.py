"""The files of a token store, and keyed access to them from a task or a training process.

- ``shards/NNNNNN.bin``: raw little-endian token ids. Taken in order, the shards hold the documents by ascending id.
- ``index/NNNNNN.mph``: the index of the keys whose fingerprint leaves that remainder. It holds the length of a perfect
  hash function in 8 bytes, the function, and one ``RECORD`` for each key in the function's order.
- ``keys/``: a Parquet table of all (doc_id, copy_no), since the index cannot list its keys.
- ``manifest.json``: the type of the ids and the number of index files. It is written last.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tallyhouse.llm.arrays import GOLDEN_RATIO_64, mix64
from tallyhouse.llm.perfect_hash import PerfectHash

# ``offset`` counts the ids before the document in its shard, and ``start`` those in the whole store.
INDEX_RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n_tokens", "<i8"),
    ]
)


def shard_path(store: str, shard: int) -> str:
    """Where a store keeps a shard."""
    return f"{store}/shards/{shard:06d}.bin"


def compute_key_fingerprints(doc_ids: pa.Array, copy_nos: np.ndarray) -> np.ndarray:
    """The 64-bit fingerprints of keys. Two ids with the same ``copy_no`` never share one."""
    variants = 2 * copy_nos + doc_ids.is_null().to_numpy(zero_copy_only=False)
    return mix64(
        mix64(doc_ids.fill_null(0).to_numpy())
        + variants.astype(np.uint64) * GOLDEN_RATIO_64
    ).view(np.int64)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is whole, so a lost or repeated task leaves no torn file."""
    file_system, path = FileSystem.from_uri(uri)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    attempt = f"{folder}/_attempt-{uuid.uuid4().hex}"
    file = file_system.open_output_stream(attempt)
    try:
        with file:
            yield file
    except BaseException:
        file_system.delete_file(attempt)
        raise
    file_system.move(attempt, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reads at any place."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def write_index(store: str, bucket: int, entries: pa.Table) -> None:
    """Write one index file from a table with the fields of ``RECORD``."""
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    function = PerfectHash.of(fingerprints)
    records = np.zeros(len(entries), INDEX_RECORD_DTYPE)
    numbers = function(fingerprints)
    for name in INDEX_RECORD_DTYPE.names:
        records[name][numbers] = entries[name].to_numpy()
    packed = function.to_bytes()
    with create_file(_index_path(store, bucket)) as file:
        file.write(len(packed).to_bytes(8, "little") + packed + records.tobytes())


def write_manifest(store: str, id_type: str, n_buckets: int, n_documents: int) -> None:
    """Mark the store as complete."""
    with create_file(f"{store}/manifest.json") as file:
        file.write(
            json.dumps(
                {"id_type": id_type, "n_buckets": n_buckets, "n_documents": n_documents}
            ).encode()
        )


class TokenReader:
    """Looks documents up in a complete store. Once a bucket's function is loaded, a look-up is two small reads."""

    def __init__(self, store: str) -> None:
        with open_file(f"{store}/manifest.json") as file:
            manifest = json.loads(file.read())
        self.n_buckets: int = manifest["n_buckets"]
        self.n_documents: int = manifest["n_documents"]
        self._id_type = np.dtype(manifest["id_type"])
        self._store = store
        self._functions: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int | None, copy_no: int = 1) -> np.ndarray | None:
        """The ids of a document, or None if the store has none. Rows that share an id are numbered from 1."""
        found, records = self.locate(
            compute_key_fingerprints(
                pa.array([doc_id], pa.int64()), np.array([copy_no])
            )
        )
        return (
            self.read(records["shard"], records["offset"], records["n_tokens"])[0]
            if found[0]
            else None
        )

    def locate(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the store has each key, and the records of those that it has."""
        records = np.zeros(len(fingerprints), INDEX_RECORD_DTYPE)
        found = np.zeros(len(fingerprints), bool)
        buckets = fingerprints % self.n_buckets
        for bucket in np.unique(buckets).tolist() if self.n_documents else ():
            rows = np.flatnonzero(buckets == bucket)
            with open_file(_index_path(self._store, bucket)) as file:
                function, first_record = self._function(bucket, file)
                numbers = function(fingerprints[rows].view(np.uint64))
                rows, places = (
                    rows[numbers >= 0],
                    first_record + INDEX_RECORD_DTYPE.itemsize * numbers[numbers >= 0],
                )
                packed = b"".join(
                    file.read_at(INDEX_RECORD_DTYPE.itemsize, place)
                    for place in places.tolist()
                )
            records[rows] = np.frombuffer(packed, INDEX_RECORD_DTYPE)
            found[rows] = records["fingerprint"][rows] == fingerprints[rows]
        return found, records[found]

    def read(
        self, shards: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """The ids at each of these places."""
        payloads, width = {}, self._id_type.itemsize
        for shard in np.unique(shards).tolist():
            with open_file(shard_path(self._store, shard)) as file:
                for row in np.flatnonzero(shards == shard).tolist():
                    payloads[row] = file.read_at(
                        width * lengths[row], width * offsets[row]
                    )
        return [
            np.frombuffer(payloads[row], self._id_type, length)
            for row, length in enumerate(lengths)
        ]

    def _function(self, bucket: int, file: pa.NativeFile) -> tuple[PerfectHash, int]:
        if bucket not in self._functions:
            n_bytes = int.from_bytes(file.read_at(8, 0), "little")
            self._functions[bucket] = (
                PerfectHash.from_bytes(file.read_at(n_bytes, 8)),
                8 + n_bytes,
            )
        return self._functions[bucket]


def _index_path(store: str, bucket: int) -> str:
    return f"{store}/index/{bucket:06d}.mph"
