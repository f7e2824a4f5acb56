"""Fill-in-the-middle training texts from seekable compressed frames.

Each text is stored as independent zstandard frames with cumulative counts of
its lines and characters.  A cut between two lines is then found by
decompressing the one frame that holds it; all other frames move to their new
place as they are.  The result is again a list of frames, so no text is held
whole in a Python worker.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import stage, table

#: Marks ahead of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FRAMES = "frames array<struct<data: binary, breaks: long, chars: long>>, units long"


@functools.cache
def codecs() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


def to_frames(text: str, size: int) -> tuple[list[tuple[bytes, int, int]], int]:
    """Frames of ``size`` characters, each with the line breaks and characters up to its end, and the number of lines."""
    pack, frames, breaks = codecs()[0].compress, [], 0
    for at in range(0, len(text), size):
        part = text[at : at + size]
        breaks += part.count("\n")
        frames.append((pack(part.encode()), breaks, at + len(part)))
    return frames, breaks + (text != "" and not text.endswith("\n"))


def framed(docs: DataFrame, size: int = 1 << 16) -> DataFrame:
    """Every text as ``frames`` of ``size`` characters, with ``units``, its number of lines.

    A frame holds its compressed ``data`` and the line ``breaks`` and ``chars``
    from the start of the text to its own end.  A null text is an empty one and
    has no frames.  Returns ``doc_id`` and these columns, one row for each row.
    """

    @F.pandas_udf(FRAMES)
    def cut(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([to_frames(text or "", size) for text in texts], columns=["frames", "units"])

    return docs.select("doc_id", cut("text").alias("_cut")).select("doc_id", "_cut.*")


class Place(NamedTuple):
    """A place in a framed text: a frame, the bytes of it that lie before, and the characters of the text before."""

    frame: int
    byte: int
    char: int


def end_of_unit(frames: Sequence[dict], units: int, unit: int) -> Place:
    """Where a text's first ``unit`` lines end; only the frame that holds this place is decompressed."""
    if unit == 0:
        return Place(0, 0, 0)
    if unit == units:
        return Place(len(frames), 0, frames[-1]["chars"])
    at = bisect.bisect_left(frames, unit, key=lambda f: f["breaks"])
    before, chars = (frames[at - 1]["breaks"], frames[at - 1]["chars"]) if at else (0, 0)
    data, end = codecs()[1].decompress(frames[at]["data"]), 0
    for _ in range(unit - before):
        end = data.index(b"\n", end) + 1
    return Place(at, end, chars + len(data[:end].decode()))


def between(frames: Sequence[dict], start: Place, end: Place) -> Iterator[bytes]:
    """Compressed frames of the text from ``start`` to ``end``: whole ones as stored, the cut ones made anew."""
    pack, unpack = (codec.compress if i == 0 else codec.decompress for i, codec in enumerate(codecs()))
    for at in range(start.frame, min(end.frame + 1, len(frames))):
        low, high = start.byte if at == start.frame else 0, end.byte if at == end.frame else None
        if low == 0 and high is None:
            yield frames[at]["data"]
        elif part := unpack(frames[at]["data"])[low:high]:
            yield pack(part)


def find(frames: Sequence[bytes], mark: bytes) -> int:
    """Byte at which ``mark`` first begins in the decompressed stream, or -1; it may lie across frames."""
    ahead, tail = 0, b""
    for frame in frames:
        window = tail + codecs()[1].decompress(frame)
        if (at := window.find(mark)) >= 0:
            return ahead - len(tail) + at
        ahead += len(window) - len(tail)
        tail = window[max(0, len(window) - len(mark) + 1) :]
    return -1


def stream(frames: Sequence[bytes], start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """The decompressed bytes from ``start`` to ``end``, frame by frame; frames outside are passed over by their sizes."""
    ahead = 0
    for frame in frames:
        size = zstandard.frame_content_size(frame)
        if ahead + size > start and (end is None or ahead < end):
            yield codecs()[1].decompress(frame)[max(0, start - ahead) : None if end is None else end - ahead]
        ahead += size


def restored(frames: Sequence[bytes], form: str) -> Iterator[bytes]:
    """The text that an output was made of, from the output and its form alone."""
    if form == "plain":
        yield from stream(frames)
        return
    prefix, suffix, middle = (find(frames, mark) for mark in (PREFIX, SUFFIX, MIDDLE))
    yield from stream(frames, prefix + len(PREFIX), suffix if form == "psm" else middle)
    yield from stream(frames, middle + len(MIDDLE))
    yield from stream(frames, suffix + len(SUFFIX), middle if form == "psm" else prefix)


def rearrange(key: object, frames: Sequence[dict], units: int, seed: int, rate: int, suffix_first: int) -> tuple:
    """Form, characters of prefix and middle, and output frames of one text."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    data = [f["data"] for f in frames]
    if not units or chance % 100 >= rate or any(find(data, mark) >= 0 for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, data
    first, second = (end_of_unit(frames, units, cut) for cut in sorted((one % (units + 1), two % (units + 1))))
    mark = codecs()[0].compress
    prefix = [mark(PREFIX), *between(frames, Place(0, 0, 0), first)]
    suffix = [mark(SUFFIX), *between(frames, second, Place(len(frames), 0, 0))]
    middle = [mark(MIDDLE), *between(frames, first, second)]
    form, ahead = ("spm", suffix + prefix) if order % 100 < suffix_first else ("psm", prefix + suffix)
    return form, first.char, second.char - first.char, ahead + middle


def fill_in_middle(texts: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Move a run of whole lines of each text to its end, for training on filling gaps.

    ``texts`` comes from :func:`framed`.  A hash of ``seed`` and ``doc_id``
    picks the run, so every run of the job gives the same result; rows with
    equal ids use equal numbers, and a null id counts as an empty one.  Of 100
    texts about ``rate`` are changed, and of those ``suffix_first`` in 100 have
    the suffix ahead of the prefix (``spm``) instead of after it (``psm``).
    Empty texts and texts that hold one of the marks stay as they are
    (``plain``).

    Returns ``doc_id``, ``units``, ``form``, ``prefix_chars``, ``middle_chars``
    and ``output``: zstandard frames that make up the new text, in order.
    """

    @F.pandas_udf("form string, prefix_chars long, middle_chars long, output array<binary>")
    def change(ids: pd.Series, frames: pd.Series, units: pd.Series) -> pd.DataFrame:
        rows = [rearrange(i, f, n, seed, rate, suffix_first) for i, f, n in zip(ids, frames, units)]
        found = pd.DataFrame(rows, columns=["form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    changed = change(F.col("doc_id").cast("string"), "frames", "units").alias("_out")
    return texts.select("doc_id", "units", changed).select("doc_id", "units", "_out.*")


def digest(parts: Iterable[bytes]) -> str:
    total = hashlib.sha256()
    for part in parts:
        total.update(part)
    return total.hexdigest()


def digests(output: str, form: str) -> Column:
    """SHA-256 of an output and of the text restored from it, taken frame by frame."""

    @F.pandas_udf("output_sha256 string, restored_sha256 string")
    def both(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
        rows = [(digest(stream(o)), digest(restored(o, f))) for o, f in zip(outputs, forms)]
        return pd.DataFrame(rows, columns=["output_sha256", "restored_sha256"])

    return both(output, form)


def middle_filling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in its form for filling in the middle, with digests of the new text and of the one restored from it."""
    changed = fill_in_middle(stage(framed(table(spark, data_dir, "documents")), "frames"))
    return changed.withColumn("_sums", digests("output", "form")).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", "_sums.*"
    )
