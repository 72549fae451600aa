"""Who took which hashtag over from whom.

An active author mentions thousands of accounts and uses thousands of hashtags, so a table
of every author, mentioned account and hashtag grows much faster than the archive. It is
never built: mentions and uses are dealt to the cells of a cube (author x mentioned
account x hashtag), where each cell matches its share in memory and returns only sums.
What is shuffled grows as the input does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 6  # of each side of the cube; every row is copied to this many cells
MATCHED_AT_ONCE = 1_000_000


def _slice(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SLICES)).cast("int")


def _cell(author: Column, source: Column, hashtag: Column) -> Column:
    return ((author * SLICES + source) * SLICES + hashtag).alias("cell")


def adoptions(talks: DataFrame, first: DataFrame) -> DataFrame:
    """Hashtags that authors used later than an account they talk to.

    ``talks`` has distinct (user_id, source_id), ``first`` one row (user_id, hashtag, at)
    for each first use. Two kinds of rows (source_id, user_id, hashtag, n) come back: with
    ``user_id``, ``n`` hashtags that this author took over from the source; with
    ``hashtag``, one that anyone took over. Both may come several times, ``n`` in parts.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))
    links = talks.select("user_id", "source_id", every.alias("copy")).select(
        _cell(_slice("user_id"), _slice("source_id"), F.col("copy")), "user_id", "source_id")
    # A use counts for its account as an author and as a source.
    copy, own, tag = F.col("copy"), _slice("user_id"), _slice("hashtag")
    uses = first.select("user_id", "hashtag", F.unix_micros("at").alias("at"),
                        F.explode(F.array(F.lit(False), F.lit(True))).alias("as_source")).select(
        "*", every.alias("copy")).select(
        F.when(F.col("as_source"), _cell(copy, own, tag)).otherwise(_cell(own, copy, tag)).alias("cell"),
        "user_id", "hashtag", "at", "as_source")
    at_once = MATCHED_AT_ONCE

    def match(links, uses):
        import numpy as np
        import pandas as pd

        tags, names = pd.factorize(uses["hashtag"])
        users, times, as_source = uses["user_id"].to_numpy(), uses["at"].to_numpy(), uses["as_source"].to_numpy(bool)

        def side(accounts, chosen):
            """The chosen uses, sorted by account and hashtag, and where those of each link's account are."""
            rows = np.flatnonzero(chosen)
            rows = rows[np.lexsort((tags[rows], users[rows]))]
            known, number = np.unique(users[rows], return_inverse=True)
            ids = accounts.to_numpy()
            at, end = (np.searchsorted(users[rows], ids, side=edge) for edge in ("left", "right"))
            return rows, number * np.int64(len(names)) + tags[rows], np.searchsorted(known, ids), at, end - at

        sides = side(links["user_id"], ~as_source), side(links["source_id"], as_source)
        sizes = sides[0][4], sides[1][4]
        taken, spread = np.zeros(len(links), np.int64), np.zeros(len(uses), bool)
        # Of the two accounts of a link, the one with fewer hashtags is looked up in the other.
        for few, chosen in ((0, sizes[0] <= sizes[1]), (1, sizes[0] > sizes[1])):
            (rows, _, _, starts, _), (others, keys, number, _, _) = sides[few], sides[1 - few]
            link = np.flatnonzero(chosen & (sizes[0] > 0) & (sizes[1] > 0))
            parts = np.cumsum(sizes[few][link]) // at_once
            for part in np.split(link, np.flatnonzero(np.diff(parts)) + 1):
                n = sizes[few][part]
                of = np.repeat(part, n)
                row = rows[np.arange(len(of)) + np.repeat(starts[part] - np.cumsum(n) + n, n)]
                wanted = number[of] * np.int64(len(names)) + tags[row]
                found = np.searchsorted(keys, wanted)
                same = found < len(keys)
                same[same] = keys[found[same]] == wanted[same]
                of, row, other = of[same], row[same], others[found[same]]
                author, source = (row, other) if few == 0 else (other, row)
                later = times[source] < times[author]
                taken += np.bincount(of[later], minlength=len(links))
                spread[source[later]] = True
        pairs = links.loc[taken > 0, ["source_id", "user_id"]].assign(hashtag=None, n=taken[taken > 0])
        tagged = uses.loc[spread, ["user_id", "hashtag"]].rename(columns={"user_id": "source_id"})
        nobody = pd.array([None] * len(tagged), "Int64")
        return pd.concat([pairs.astype({"user_id": "Int64"}), tagged.assign(user_id=nobody, n=0)])

    return links.groupBy("cell").cogroup(uses.groupBy("cell")).applyInPandas(
        match, "source_id bigint, user_id bigint, hashtag string, n bigint")
