"""Binary token ID store with random access by document.

Each document is stored as one Zstandard frame. Short frames compress poorly on their own, so all frames share a
dictionary trained on serialized token ID arrays. A store is a directory containing:

* ``dictionary.zstd``;
* ``shards/*.bin``: a magic number, the dictionary's SHA-256, then frames in ascending ``doc_id`` order;
* ``index``: Parquet with each document's ``shard``, byte ``offset`` and ``size``, ``n_tokens``, and ``start``,
  the total token count of all preceding documents;
* ``manifest.json``, written last: the dictionary and tokenizer hashes, the end-of-document ID and the ID dtype.

Each task attempt writes a uniquely named shard, and only the attempt that Spark commits is indexed. A lost
executor can therefore leave an orphaned file, but cannot corrupt the store.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.formats.bgzf import locate
from strandloom.functions.flat import (
    sizes_to_offsets,
    to_arrow_strings,
    iter_batch_slices,
    find_run_offsets,
)
from strandloom.llm.tables import bounded_sample
from strandloom.llm.tasks import CHUNK_BYTES, chunk_by_text_size
from strandloom.llm.tokenizing import Encoder, Tokenization
from strandloom.session import get_shuffle_partitions

MAGIC = b"SLTOKEN1"
INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, size bigint, start bigint, n_tokens bigint"


@dataclass(frozen=True)
class _Codec:
    """A store's compression dictionary and the NumPy dtype used to serialize token IDs."""

    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def compress(self, ids: np.ndarray, doc_offsets: np.ndarray) -> list[bytes]:
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary),
            write_checksum=True,
        )
        return [
            compressor.compress(array)
            for array in _serialize_ids(ids, doc_offsets, self.id_type)
        ]

    def decompress(
        self, data: bytes, frame_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        )
        frames = (data[start:stop] for start, stop in pairwise(frame_offsets.tolist()))
        arrays = [
            np.frombuffer(decompressor.decompress(frame), self.id_type)
            for frame in frames
        ]
        return np.concatenate(arrays, dtype="<u4"), sizes_to_offsets(
            np.array([len(array) for array in arrays])
        )


def _serialize_ids(
    ids: np.ndarray, doc_offsets: np.ndarray, id_type: str
) -> list[bytes]:
    return to_arrow_strings(ids.astype(id_type), doc_offsets, pa.binary()).to_pylist()


def _train_codec(
    prefixes: DataFrame, encoder: Encoder, sample_documents: int, dictionary_bytes: int
) -> _Codec:
    texts = (
        bounded_sample(prefixes, "doc_id", sample_documents)
        .toArrow()["text"]
        .combine_chunks()
    )
    id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    samples = _serialize_ids(*encoder(texts), id_type)
    try:
        return _Codec(
            zstandard.train_dictionary(dictionary_bytes, samples, k=64, d=6).as_bytes(),
            id_type,
        )
    except zstandard.ZstdError:
        # Too few samples to train on. Zstandard accepts any content as a dictionary, so use the raw samples.
        return _Codec(b"".join(samples)[:dictionary_bytes], id_type)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    codec: _Codec,
    encoder: Callable[[], Encoder],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a shard and yield its index rows, with ``start`` relative to the shard."""
    chunks = chunk_by_text_size(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    task = TaskContext.get()
    shard = f"{task.partitionId():07d}-{task.taskAttemptId()}.bin"
    filesystem, path = locate(f"{folder}/{shard}")
    with filesystem.open_output_stream(path) as file:
        byte_offset, token_offset = file.write(codec.header), 0
        for chunk in chain([first_chunk], chunks):
            ids, doc_offsets = encoder()(chunk["text"])
            frames = codec.compress(ids, doc_offsets)
            sizes = np.array([len(frame) for frame in frames])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": pa.repeat(shard, len(frames)),
                    "offset": byte_offset + sizes_to_offsets(sizes)[:-1],
                    "size": sizes,
                    "start": token_offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                }
            )
            byte_offset += file.write(b"".join(frames))
            token_offset += len(ids)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenization: Tokenization,
    sample_documents: int = 2000,
    dictionary_bytes: int = 112 << 10,
    sample_characters: int = 4096,
) -> None:
    """Tokenize each document in full and write a token store to ``folder``, which must not exist.

    A dictionary only helps compress the start of a frame, so it is trained on the first ``sample_characters`` of at
    most ``sample_documents`` documents. Both settings affect file size only, never the stored token IDs.

    Null or empty text is stored as just the end-of-document ID. Very long text is still one frame, which must fit
    in task memory. Every row is stored: null ``doc_id`` values sort first, and rows with the same ``doc_id`` are
    ordered by text hash. Other columns are not read. Empty input produces a store with an empty index.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    if storage.exists(spark, folder):
        raise FileExistsError(folder)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    prefixes = docs.selectExpr("doc_id", f"left(text, {sample_characters}) AS text")
    codec = _train_codec(
        prefixes, Encoder(tokenization), sample_documents, dictionary_bytes
    )
    storage.make_folder(spark, f"{folder}/shards")
    storage.write_bytes(spark, f"{folder}/dictionary.zstd", codec.dictionary)

    sorted_docs = docs.repartitionByRange(
        get_shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id", F.hash("text"))
    write_shard = partial(
        _write_shard,
        folder=f"{folder}/shards",
        codec=codec,
        encoder=tokenization.on_workers(spark),
    )
    with storage.staging_scope():
        index = storage.stage(
            sorted_docs.mapInArrow(write_shard, INDEX_SCHEMA), "shard-indexes"
        )
        shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("ids"))
        shard_offsets = shard_totals.selectExpr(
            "shard", "sum(ids) OVER (ORDER BY shard) - ids AS earlier"
        )
        index.join(F.broadcast(shard_offsets), "shard").selectExpr(
            "doc_id", "shard", "offset", "size", "earlier + start AS start", "n_tokens"
        ).write.parquet(f"{folder}/index")
    manifest = {
        "dictionary_sha256": hashlib.sha256(codec.dictionary).hexdigest(),
        "tokenizer_sha256": tokenization.sha256,
        "end_id": tokenization.end_id,
        "id_type": codec.id_type,
    }
    storage.write_text(spark, f"{folder}/manifest.json", json.dumps(manifest, indent=2))


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str, codec: _Codec
) -> Iterator[pa.RecordBatch]:
    """Read and decompress the frames for sorted index rows, coalescing adjacent frames into a single read."""
    for batch in batches:
        for shard_start, shard_stop in pairwise(
            find_run_offsets(batch["shard"].dictionary_encode().indices.to_numpy())
        ):
            rows = batch[shard_start:shard_stop]
            offsets = rows["offset"].to_numpy()
            sizes = rows["size"].to_numpy()
            packed_offsets = sizes_to_offsets(sizes)[:-1]
            filesystem, path = locate(f"{folder}/{rows['shard'][0]}")
            with filesystem.open_input_file(path) as file:
                if file.read(len(codec.header)) != codec.header:
                    raise ValueError(
                        f"{path} wasn't written with this store's dictionary"
                    )
                for chunk in iter_batch_slices(
                    rows["n_tokens"].to_numpy(), CHUNK_BYTES
                ):
                    for start, stop in pairwise(
                        chunk.start
                        + find_run_offsets((offsets - packed_offsets)[chunk])
                    ):
                        frame_offsets = sizes_to_offsets(sizes[start:stop])
                        ids, doc_offsets = codec.decompress(
                            file.read_at(frame_offsets[-1], offsets[start]),
                            frame_offsets,
                        )
                        result = rows[start:stop].select(["doc_id", "start"])
                        result = result.append_column(
                            "n_tokens", pa.array(np.diff(doc_offsets))
                        )
                        yield result.append_column(
                            "ids", to_arrow_strings(ids, doc_offsets, pa.binary())
                        )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read a token store as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    If ``doc_ids`` is given, only those documents' frames are read. The read fails if the dictionary does not match
    the manifest or a shard, or if a frame has an invalid checksum.
    """
    folder = storage.qualify_path(spark, folder)
    manifest = json.loads(storage.read_text(spark, f"{folder}/manifest.json"))
    codec = _Codec(
        storage.read_bytes(spark, f"{folder}/dictionary.zstd"), manifest["id_type"]
    )
    if hashlib.sha256(codec.dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary of {folder} isn't the one that its manifest names"
        )
    index = storage.read_table(spark, INDEX_SCHEMA, f"{folder}/index")
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    sorted_index = index.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).sortWithinPartitions("start")
    read_frames = partial(_read_frames, folder=f"{folder}/shards", codec=codec)
    return sorted_index.mapInArrow(
        read_frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
