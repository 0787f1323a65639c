r"""Fill-in-the-middle: texts cut in three and put in another order, so that a model learns to write the middle last.

A text is cut between units (a run of letters A-Z, or any other single character) at two places drawn from a
hash of its id. Marks go in at the cuts, and two neighbouring blocks then change places inside the buffer: a
rotation, made of three reversals, which needs no second copy of a long text. The same rotation with the blocks'
sizes exchanged restores the text exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerograph.llm.arrowtext import flat, slices
from aerograph.llm.tables import schema_with

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# bytes exchanged at once by a reversal
BLOCK = 1 << 16
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def reverse(buffer: bytearray, start: int, stop: int) -> None:
    """Reverse a range in place, exchanging blocks from its two ends."""
    while stop - start > 1:
        n = min(BLOCK, (stop - start) // 2)
        left = buffer[start:start + n]
        left.reverse()
        right = buffer[stop - n:stop]
        right.reverse()
        buffer[start:start + n], buffer[stop - n:stop] = right, left
        start, stop = start + n, stop - n


def rotate(buffer: bytearray, start: int, cut: int, stop: int) -> None:
    """Let the blocks before and after ``cut`` change places."""
    reverse(buffer, start, cut)
    reverse(buffer, cut, stop)
    reverse(buffer, start, stop)


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with marks at both cuts and its suffix before its middle, or before all else."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    moved = 0 if form == SUFFIX_FIRST else first + len(PREFIX)
    rotate(buffer, moved, second + len(PREFIX) + len(MIDDLE), len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    rotate(buffer, buffer.find(SUFFIX), buffer.find(PREFIX if form == SUFFIX_FIRST else MIDDLE), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(mark)
        del buffer[at:at + len(mark)]
    return bytes(buffer)


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where a unit of a text begins."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    opens = (data & 0xC0) != 0x80
    opens[1:] &= ~(letter[1:] & letter[:-1])
    opens[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return np.flatnonzero(opens)


def characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id only; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), seed: int = 1, percent: int = 90,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange ``percent`` of all texts, ``suffix_first_percent`` of them with the suffix before the prefix.

    Returns the columns in ``keep`` and ``n`` (units of the text), ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars`` (null when plain) and ``output``. Null texts count as empty. Empty texts
    and those that hold a mark stay plain. Rows with one id share their draws; each gives one row.
    """
    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("_text")):
                part = batch.slice(start, end - start)
                data, bounds = flat(part.column("_text"))
                units = unit_starts(data, bounds)
                upto = np.searchsorted(units, bounds)
                units = np.append(units, len(data))
                drawn = part.column("_draws").flatten().to_numpy().reshape(-1, 4)
                rows = []
                for (a, b), first, last, (h1, h2, h3, h4) in zip(zip(bounds, bounds[1:]), upto, upto[1:], drawn.tolist()):
                    text, n = data[a:b].tobytes(), int(last - first)
                    if not n or h3 % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        rows.append((n, PLAIN, None, None, text))
                        continue
                    cuts = [int(units[first + k] if k < n else b) for k in sorted((h1 % (n + 1), h2 % (n + 1)))]
                    form = SUFFIX_FIRST if h4 % 100 < suffix_first_percent else PREFIX_FIRST
                    rows.append((n, form, characters(data[a:cuts[0]]), characters(data[cuts[0]:cuts[1]]),
                                 rearranged(text, cuts[0] - int(a), cuts[1] - int(a), form)))
                told = [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *told[:4], told[4].cast(pa.string())],
                                                 [*part.schema.names[:-2], "n", "form", "prefix_chars", "middle_chars", "output"])

    chosen = docs.select(*keep, F.array(*draws(docs["doc_id"], seed)).alias("_draws"), docs["text"].alias("_text"))
    more = "n long, form string, prefix_chars long, middle_chars long, output string"
    return chosen.mapInArrow(changed, schema_with(chosen.drop("_draws", "_text"), more))


def restore(rearranged_texts: DataFrame) -> DataFrame:
    """Add ``restored``: the text that ``output`` and ``form`` were made from. A null output counts as empty."""
    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("output")):
                part = batch.slice(start, end - start)
                outputs = part.column("output").cast(pa.binary())
                texts = [restored(o.as_py() or b"", f.as_py()) for o, f in zip(outputs, part.column("form"))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                                 [*part.schema.names, "restored"])

    return rearranged_texts.mapInArrow(again, schema_with(rearranged_texts, "restored string"))
