"""Pack documents into training windows by best fit, keeping conflicts apart.

A window has room for a fixed number of words.  Documents go, longest first,
into the window they fill most tightly.  Windows are kept in order of the room
they have left, each with a bitmap of the sources and one of the groups of equal
texts that it holds; the search starts at the tightest window that is large
enough and goes on until it meets one that has neither the document's source nor
a copy of it.

Documents are hashed into groups of about the same number of words, which are
packed independently, so the work spreads evenly at any size and a source that
holds a third of all rows is spread over all groups.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import WORD, word_count

#: Words of the documents that are packed together, about.
GROUP_WORDS = 1_000_000
PACKED = "window_id long, n_words long, doc_ids array<long>, starts array<long>, lengths array<long>, text string"


def best_fit(lengths: list[int], sources: list[int], copies: list[int], capacity: int) -> list[list[int]]:
    """Items per window.  ``sources`` and ``copies`` are bit masks; items that
    share a bit of either never share a window."""
    windows: list[list[int]] = []
    held: list[tuple[int, int]] = []
    rooms: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(rooms, (lengths[item], -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & sources[item] or held[rooms[at][1]][1] & copies[item]):
            at += 1
        if at < len(rooms):
            room, window = rooms.pop(at)
        else:
            room, window = capacity, len(windows)
            windows.append([])
            held.append((0, 0))
        windows[window].append(item)
        held[window] = (held[window][0] | sources[item], held[window][1] | copies[item])
        if room > lengths[item]:
            insort(rooms, (room - lengths[item], window))
    return windows


def _masks(values: pd.Series, windows: int = 0) -> list[int]:
    """A bit for each value; none for values that occur once, which conflict with nothing.  A value that occurs more
    often than there are ``windows`` gets several bits in turn, as few as let its items fit in that many."""
    repeated = values.where(values.duplicated(keep=False))
    if windows:
        turns = repeated.groupby(repeated).transform("size").add(windows - 1) // windows
        repeated = pd.Series(list(zip(repeated, repeated.groupby(repeated).cumcount() % turns, strict=True)), dtype=object).where(repeated.notna().to_numpy())
    codes = pd.factorize(repeated)[0]
    return [0 if code < 0 else 1 << int(code) for code in codes]


def pack_windows(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Windows of at most ``capacity`` words: window_id, n_words, doc_ids, starts, lengths, text.

    The three lists name, for each part of the text, its document, the word it
    starts at and its words.  A document longer than a window fills windows of
    its own, and what is left of it is packed like a document.  Parts are
    separated by an empty line.  Texts without words take no room and are in no
    window.  Documents of a null source conflict with nothing but their copies.  A
    source with more documents than there would be full windows may be in one
    several times, as evenly as possible.
    """
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("words")).where("words > 0")
    groups = 1 + (sized.agg(F.sum("words")).first()[0] or 0) // GROUP_WORDS

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        # pandas would turn ids beside a null into floating point, so they come as text
        frame["doc_id"] = pd.Series([None if x is None else int(x) for x in frame["doc_id"]], index=frame.index, dtype=object)
        frame = frame.sort_values(["doc_id", "text"], ignore_index=True)
        done, parts = [], []
        for row in frame.itertuples():
            if row.words > capacity:
                begins = [m.start() for m in re.finditer(WORD, row.text)]
                for at in range(0, row.words - capacity + 1, capacity):
                    end = begins[at + capacity] if at + capacity < row.words else len(row.text)
                    done.append([(row.doc_id, at, capacity, row.text[begins[at]:end].rstrip())])
                if at := row.words // capacity * capacity if row.words % capacity else 0:
                    parts.append((row.Index, row.doc_id, at, row.words - at, row.text[begins[at]:]))
            elif row.words == capacity:
                done.append([(row.doc_id, 0, row.words, row.text)])
            else:
                parts.append((row.Index, row.doc_id, 0, row.words, row.text))
        of = frame.iloc[[p[0] for p in parts]].reset_index(drop=True)
        lengths = [p[3] for p in parts]
        packed = best_fit(lengths, _masks(of["source"], -(-sum(lengths) // capacity)), _masks(of["text"]), capacity)
        windows = done + [[parts[i][1:] for i in window] for window in packed]
        first = int(frame["packing_group"].iloc[0]) << 32
        return pd.DataFrame({
            "window_id": range(first, first + len(windows)), "n_words": [sum(p[2] for p in w) for w in windows],
            "doc_ids": [[p[0] for p in w] for w in windows], "starts": [[p[1] for p in w] for w in windows],
            "lengths": [[p[2] for p in w] for w in windows], "text": ["\n\n".join(p[3] for p in w) for w in windows]})

    group = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups))
    return sized.withColumns({"packing_group": group, "doc_id": F.col("doc_id").cast("string")}).groupBy("packing_group").applyInPandas(pack, PACKED)


def packed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 words, sources spread evenly over them and equal texts kept apart."""
    return pack_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
