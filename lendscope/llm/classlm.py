"""Language-model scores from a class-based bigram model.

The most frequent words are put into classes by exchange clustering: one word
after another moves to the class that makes the corpus most likely, as long as
any move helps. Every other word seen at least twice then joins the class that
makes its own neighbours most likely. A text's probability is that of its
sequence of classes times that of each word within its class. Words seen once
and those never seen share one more class.

Words are counted over all training texts. The counts and classes of words with
at least a millionth of all tokens go to every task (there can't be more than a
million such words); those of all others are joined on the word.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.batches import small_batches
from lendscope.session import materialise

HEAD_SHARE = 2.0**-20  # words above this share of all tokens are looked up in memory
EXCHANGED = 2_048  # most frequent words, whose classes are found by exchange
LEAST_COUNT = 2  # a word seen less often tells too little about its neighbours for a class
CLASSES = 24
SWEEPS = 12
SMOOTHING = 2.0
JOINED = 255  # in place of a class until the word is joined
CODED = "ids binary, words long, known long, logs double, tail string"


def lower_words(text: Column) -> Column:
    """Words between ASCII white space, with only A-Z lower-cased; a blank text gives one empty word."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(lowered, r"[\x20\x09-\x0D]+")


def held_out() -> Column:
    """Whether a document is kept from training: one in seven, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def exchange_classes(size: int, left: np.ndarray, right: np.ndarray, counts: np.ndarray, classes: int = CLASSES, fixed: int = 0) -> np.ndarray:
    """A class for each of ``size`` words from their bigram counts, by exchange from a start by frequency.

    The last ``fixed`` words stay alone in classes of their own, after all others.

    The likelihood of a class bigram model depends on ``x log x`` of the class
    bigram counts and of the class counts only; a move changes two rows and
    two columns of them.
    """
    free = size - fixed
    open_ = min(classes, free)  # classes that words can move to
    own = np.concatenate([np.arange(free) % max(1, open_), open_ + np.arange(fixed)])
    classes = open_ + fixed
    order = np.argsort(left, kind="stable")
    starts = np.searchsorted(left[order], np.arange(size + 1))
    order_r = np.argsort(right, kind="stable")
    starts_r = np.searchsorted(right[order_r], np.arange(size + 1))
    table = np.bincount(own[left] * classes + own[right], counts, classes * classes).reshape(classes, classes)

    def value(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-12))

    for _ in range(SWEEPS):
        moved = 0
        for w in range(free):
            after, before = order[starts[w] : starts[w + 1]], order_r[starts_r[w] : starts_r[w + 1]]
            itself = counts[after][right[after] == w].sum()
            out = np.bincount(own[right[after]], counts[after], classes)
            into = np.bincount(own[left[before]], counts[before], classes)
            old = own[w]
            out[old] -= itself
            into[old] -= itself
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= itself
            # likelihood gained by adding the word to each class
            gain = (value(table + out) - value(table)).sum(1) + (value(table + into[:, None]) - value(table)).sum(0)
            both = np.diag(table)
            gain += value(both + out + into + itself) - value(both + out) - value(both + into) + value(both)
            rows, columns = table.sum(1), table.sum(0)
            gain -= value(rows + out.sum() + into + itself) - value(rows) + value(columns + into.sum() + out + itself) - value(columns)
            gain = gain[:open_]
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            table[new] += out
            table[:, new] += into
            table[new, new] += itself
            own[w] = new
            moved += new != old
        if not moved:
            break
    return own


class ClassModel:
    """Counts and classes of the frequent words, and the class bigrams (rest and end of text are classes too)."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.ids = {w.encode(): i for i, w in enumerate(words)}  # by falling count
        self.counts = counts
        self.exchanged = min(EXCHANGED, int((counts >= LEAST_COUNT).sum()))
        self.logs = np.log10(np.append(counts, 0) + 1.0)  # a word that isn't here has number -1: the last place

    def code(self, text: str | None) -> tuple[bytes, int, int, float, str]:
        """A text's words by number, how many there are and are known, their log counts plus one, and the words to join."""
        words = (text or "").encode().lower().split()
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int32, len(words))
        tail = b" ".join(w for w, i in zip(words, ids.tolist()) if i < 0)
        return ids.astype("<i4").tobytes(), len(words), int((ids >= 0).sum()), float(self.logs[ids].sum()), tail.decode()

    def word_pairs(self, ids: bytes) -> np.ndarray:
        """Neighbours as single numbers; all words without exchange count as one, the end of the text as another."""
        words = np.frombuffer(ids, "<i4").astype(np.int64)
        words = np.where((words >= 0) & (words < self.exchanged), words, self.exchanged)
        path = np.concatenate([[self.exchanged + 1], words, [self.exchanged + 1]])
        return path[:-1] * (self.exchanged + 2) + path[1:]

    def set_exchanged(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> None:
        """Classes of the exchanged words from their pairs, and what each pair of neighbours says for each class."""
        own = exchange_classes(self.exchanged + 2, left, right, n, fixed=2)
        self.rest = int(own[-2])
        self.end, self.size = self.rest + 1, self.rest + 2
        self.of = np.full(len(self.counts) + 1, self.rest, dtype=np.uint8)
        self.of[: self.exchanged] = own[:-2]
        table = 1 + np.bincount(own[left] * self.size + own[right], n, self.size**2).reshape(self.size, self.size)
        before, after = np.log(table[:, : self.rest]), np.log(table[: self.rest].T)
        self.fit = (before[:, None] + after[None] - 2 * np.log(table.sum(0)[: self.rest])).reshape(self.size**2, self.rest)

    def contexts(self, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of a text's words without exchange, and the classes of both neighbours as one number."""
        words = np.frombuffer(ids, "<i4")
        path = np.concatenate([[self.end], self.of[words], [self.end]]).astype(np.int64)
        other = (words < 0) | (words >= self.exchanged)
        return words[other].astype(np.int64), (path[:-2] * self.size + path[2:])[other]

    def context_pairs(self, ids: bytes) -> np.ndarray:
        """Words here without exchange, each with its neighbours' classes, as single numbers."""
        words, around = self.contexts(ids)
        return (words * self.size**2 + around)[words >= 0]

    def best_classes(self, seen: list[np.ndarray]) -> np.ndarray:
        """The likeliest class of each word; ``seen`` has its contexts, each as ``count * size**2 + context``."""
        flat = np.concatenate(seen)
        n, around = np.divmod(flat, self.size**2)
        starts = np.cumsum([0, *map(len, seen[:-1])])
        if not self.rest:
            return np.full(len(seen), self.rest)
        best = np.add.reduceat(self.fit[around] * n[:, None], starts).argmax(1)
        return np.where(np.add.reduceat(n, starts) >= LEAST_COUNT, best, self.rest)

    def set_classes(self, words: np.ndarray, classes: np.ndarray) -> None:
        self.of[words] = classes
        # counts of words within their class: add-one for those seen too rarely for a class of their own
        self.own = np.log10(np.append(self.counts, 0) + (self.of == self.rest))

    def path(self, ids: bytes) -> tuple[bytes, float]:
        """A text's classes, ``JOINED`` for words that aren't here, and the log counts of the others within them."""
        words = np.frombuffer(ids, "<i4")
        return np.where(words < 0, JOINED, self.of[words]).astype(np.uint8).tobytes(), float(self.own[words].sum())

    def whole_path(self, path: bytes, joined: np.ndarray | None) -> bytes:
        """``path`` with the classes of joined words, given as ``place * 256 + class``; those never seen have the last one."""
        classes = np.frombuffer(path, np.uint8).copy()
        at = np.flatnonzero(classes == JOINED)
        classes[at] = self.rest
        if joined is not None:
            classes[at[joined >> 8]] = joined & 255
        return classes.tobytes()

    def class_pairs(self, path: bytes) -> np.ndarray:
        ends = np.concatenate([[self.end], np.frombuffer(path, np.uint8), [self.end]]).astype(np.int64)
        return ends[:-1] * self.size + ends[1:]

    def set_transitions(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> None:
        table = np.bincount(left * self.size + right, n, self.size**2).reshape(self.size, self.size)
        share = (table.sum(0) + 1) / (table.sum() + self.size)
        moves = np.log10((table + SMOOTHING * share) / (table.sum(1, keepdims=True) + SMOOTHING))
        totals = np.maximum(table.sum(0), 1)
        # the words of the last class were seen once each; one place more is for all unseen words
        totals[self.rest] = 2 * table[:, self.rest].sum() + 1
        totals[self.end] = 1
        self.moves = (moves - np.log10(totals)).ravel()

    def score(self, path: bytes) -> float:
        """Log probability of a text's classes, less the log sizes of the classes."""
        return float(self.moves[self.class_pairs(path)].sum())


def _summed(texts: DataFrame, pairs_of) -> DataFrame:
    """``pair, n`` over the training texts; ``pairs_of`` gives the pairs of a text's ``codes`` as single numbers."""

    def count(batches):
        held, n = [], 0
        for batch in batches:
            for codes in batch["codes"]:
                held.append(pairs_of(codes))
                n += len(held[-1])
                if n > 2_000_000:
                    values, counts = np.unique(np.concatenate(held), return_counts=True)
                    yield pd.DataFrame({"pair": values, "n": counts})
                    held, n = [], 0
        if held:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            yield pd.DataFrame({"pair": values, "n": counts})

    return texts.mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _split_pairs(summed: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = summed.toArrow()
    pair, n = table["pair"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(pair)
    return pair[order] // size, pair[order] % size, n[order].astype(float)


def documents_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under the class model and under plain word counts."""
    return text_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))


def text_scores(df: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``df``.

    Both scores are base-10 logarithms of the whole text's probability, its
    end included; ``base_score`` is that of single words with add-one counts.
    Null texts count as empty, repeated rows are learned from and scored each;
    without any training text every word is unknown.
    """
    spark = df.sparkSession
    small_batches(spark)
    docs = df.select("doc_id", "text", held_out().alias("held_out"))
    words = docs.where(~F.col("held_out")).select(F.explode(lower_words(F.col("text"))).alias("word")).where("word != ''")
    counts = materialise(words.groupBy("word").agg(F.count(F.lit(1)).alias("c")), purpose="word-counts")
    texts = docs.where(~F.col("held_out")).count()
    total, types = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    total, types = total + texts, types + (texts > 0)  # each text's end is a token, and one more type
    head = counts.where(F.col("c") >= total * HEAD_SHARE).toArrow().sort_by([("c", "descending"), ("word", "ascending")])
    model = ClassModel(head["word"].to_pylist(), head["c"].to_numpy())
    sent = spark.sparkContext.broadcast(model)

    @pandas_udf(CODED)
    def coded_text(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.code(t) for t in column], columns=["ids", "words", "known", "logs", "tail"])

    coded = docs.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), coded_text("text").alias("x"))
    coded = materialise(coded.select("doc_id", "held_out", "row", "x.*"), purpose="coded")
    training = coded.where(~F.col("held_out"))
    model.ids = {}  # only needed to code texts

    pairs = _summed(training.select(F.col("ids").alias("codes")), lambda codes: sent.value.word_pairs(codes))
    model.set_exchanged(*_split_pairs(pairs, model.exchanged + 2))
    grouped = spark.sparkContext.broadcast(model)
    contexts = model.size**2

    @pandas_udf("int")
    def best_class(column: pd.Series) -> pd.Series:
        return pd.Series(grouped.value.best_classes(list(column)))

    @pandas_udf("array<int>")
    def joined_contexts(column: pd.Series) -> pd.Series:
        found = (grouped.value.contexts(ids) for ids in column)
        return pd.Series([around[words < 0].astype(np.int32) for words, around in found])

    seen = F.collect_list(F.col("n") * contexts + F.col("around")).alias("seen")  # at most one entry a pair of classes
    near = _summed(training.select(F.col("ids").alias("codes")), lambda codes: grouped.value.context_pairs(codes))
    near = near.select(F.expr(f"pair div {contexts}").alias("id"), (F.col("pair") % contexts).alias("around"), "n")
    frequent = near.groupBy("id").agg(seen).select("id", best_class("seen").alias("class")).toArrow()

    has_tail = F.col("tail") != ""
    zipped = F.arrays_zip(F.split("tail", " ").alias("word"), joined_contexts("ids").alias("around"))
    tail = training.where(has_tail).select(F.inline(zipped)).toDF("word", "around").repartition("word")
    tail = tail.groupBy("word", "around").agg(F.count(F.lit(1)).alias("n")).groupBy("word").agg(F.sum("n").alias("c"), seen)
    rare = materialise(tail.select("word", "c", best_class("seen").alias("class")), purpose="rare-words")

    model.set_classes(frequent["id"].to_numpy(), frequent["class"].to_numpy())
    classed = spark.sparkContext.broadcast(model)

    @pandas_udf("path binary, own double")
    def class_path(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classed.value.path(ids) for ids in column], columns=["path", "own"])

    @pandas_udf("binary")
    def whole_path(column: pd.Series, joined: pd.Series) -> pd.Series:
        return pd.Series([classed.value.whole_path(p, j) for p, j in zip(column, joined)], dtype=object)

    places = coded.where(has_tail).select("row", F.posexplode(F.split("tail", " ")).alias("place", "word"))
    joined = places.join(rare, "word").groupBy("row").agg(
        F.collect_list(F.col("place").cast("long") * 256 + F.col("class")).alias("joined"),  # of one text
        F.sum(F.log10(F.col("c") + 1)).alias("joined_logs"),
        F.sum(F.log10(F.col("c") + (F.col("class") == model.rest).cast("int"))).alias("joined_own"),
    )
    # a byte a word is shuffled, not its number
    paths = coded.select("doc_id", "held_out", "row", "words", "known", "logs", class_path("ids").alias("x")).join(joined, "row", "left")
    paths = materialise(
        paths.select(
            "doc_id",
            "held_out",
            (F.col("words") + 1).alias("n_tokens"),
            (F.col("known") + F.coalesce(F.array_size("joined"), F.lit(0)) + int(texts > 0)).alias("n_known"),
            (F.col("logs") + F.coalesce("joined_logs", F.lit(0.0))).alias("logs"),
            (F.col("x.own") + F.coalesce("joined_own", F.lit(0.0))).alias("own"),
            whole_path("x.path", "joined").alias("path"),
        ),
        purpose="class-paths",
    )
    moves = _summed(paths.where(~F.col("held_out")).select(F.col("path").alias("codes")), lambda codes: classed.value.class_pairs(codes))
    model.set_transitions(*_split_pairs(moves, model.size))
    final = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def path_score(column: pd.Series) -> pd.Series:
        return pd.Series([final.value.score(p) for p in column], dtype=float)

    return paths.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(texts + 1)) - F.col("n_tokens") * float(np.log10(total + types + 1))).alias("base_score"),
        (path_score("path") + F.col("own")).alias("score"),
    )
