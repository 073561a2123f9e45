"""Rewrite texts for infilling: a model reads what stands before and after a gap, then writes the gap.

A text is cut at two word ends into prefix, middle and suffix.  Sentinels go in
front of the three parts, and one rotation inside the text's own buffer brings
them into their new order: two neighbouring blocks change places when each is
reversed and then both together.  The same rotation, read from the sentinels,
leads back to the exact text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mostrador.llm.arrays import Texts, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ADDED = {"n_units": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}


def _reverse(text: memoryview, start: int, end: int) -> None:
    text[start:end] = text[start:end][::-1]


def rotate(text: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:cut`` and ``cut:end`` in place."""
    with memoryview(text) as view:
        _reverse(view, start, cut)
        _reverse(view, cut, end)
        _reverse(view, start, end)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """``text``, cut at two byte offsets, in the order of ``form``: prefix, suffix, middle (psm) or suffix, prefix, middle (spm)."""
    out = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        out[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(out, middle if form == "psm" else 0, suffix, len(out))
    return out


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given; a plain output is the text itself."""
    if form == "plain":
        return output
    out = bytearray(output)
    # The block that follows the suffix goes back in front of it.
    suffix, after = out.index(SUFFIX), out.index(MIDDLE if form == "psm" else PREFIX)
    rotate(out, suffix, after, len(out))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = out.rindex(sentinel)
        del out[at : at + len(sentinel)]
    return bytes(out)


def _draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16])


def _n_chars(part: np.ndarray) -> int:
    return int(np.count_nonzero((part & 0xC0) != 0x80))


def _unit_ends(texts: Texts, i: int) -> np.ndarray:
    """Where the units of a text end: each word with the white space before it, then white space at the end."""
    low, high = texts.bounds[i], texts.bounds[i + 1]
    _, end, first = texts.words
    ends = end[first[i] : first[i + 1]] - low
    filled = ends[-1] if len(ends) else 0
    return ends if filled == high - low else np.append(ends, high - low)


def _transform(names: list[str], seed: int, share: int, suffix_first: int):
    def one(texts: Texts, i: int, doc_id: int | None) -> tuple:
        data = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
        text, ends = data.tobytes(), _unit_ends(texts, i)
        n = len(ends)
        one_cut, other_cut, form_draw, order_draw = _draws(seed, doc_id)
        if not text or form_draw % 100 >= share or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
            return text, n, "plain", None, None
        form = "spm" if order_draw % 100 < suffix_first else "psm"
        first, second = (int(ends[c - 1]) if c else 0 for c in sorted((one_cut % (n + 1), other_cut % (n + 1))))
        return bytes(rearrange(text, first, second, form)), n, form, _n_chars(data[:first]), _n_chars(data[first:second])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in slices(batch["text"], fold=False):
                part = batch.slice(low, len(texts))
                made = zip(*(one(texts, i, doc_id.as_py()) for i, doc_id in enumerate(part["doc_id"])))
                columns = [pa.array(values, kind) for values, kind in zip(made, (pa.binary(), *ADDED.values()))]
                new = dict(zip(("text", *ADDED), (columns[0].cast(pa.string()), *columns[1:])))
                yield pa.RecordBatch.from_arrays([new[n] if n in new else part[n] for n in names], names)

    return run


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rewrite ``share`` percent of the texts for infilling, ``suffix_first`` percent of those with the suffix in front.

    Returns ``docs`` with ``text`` rewritten and four more columns, which
    replace any of the same names: ``n_units`` (places to cut at, less one),
    ``form`` (plain, psm or spm), ``prefix_chars`` and ``middle_chars`` (null if
    plain).  Cuts and form depend on ``seed`` and ``doc_id`` alone, so reruns
    and repeated rows agree; a null id counts as an id of its own.  Null texts
    become empty ones.  Empty texts and texts that contain a sentinel stay
    plain, so every output can be restored.
    """
    docs = docs.drop(*ADDED)
    kinds = [T.LongType(), T.StringType(), T.LongType(), T.LongType()]
    kept = [T.StructField("text", T.StringType()) if f.name == "text" else f for f in docs.schema.fields]
    schema = T.StructType([*kept, *map(T.StructField, ADDED, kinds)])
    return docs.mapInArrow(_transform(schema.names, seed, share, suffix_first), schema)


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column, forms = batch["text"].cast(pa.binary()), batch["form"].to_pylist()
        texts = pa.array([restore(text.as_py(), form) for text, form in zip(column, forms)], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([texts if n == "text" else batch[n] for n in batch.schema.names], batch.schema.names)


def restore_texts(rewritten: DataFrame) -> DataFrame:
    """Turn the outputs of ``fill_in_middle`` back into the texts, from ``text`` and ``form`` alone."""
    return rewritten.mapInArrow(_restored, rewritten.schema)
