"""Personal data: four exact patterns, and identifiers found by the company they keep.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
They are the seeds of a bootstrap: the words that stand before an entity are
a lexical pattern, and other tokens with digits that follow the same words
may be identifiers nobody wrote a pattern for. Patterns and instances form a
graph. In each round a pattern scores by the share of its instances that are
known or believed, an instance by the best of its patterns. What
high-confidence patterns introduce is marked as an identifier.

All of it is SQL expressions and joins; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import materialise

_LOCAL = "[A-Za-z0-9._%+-]"
# In reading order. Lookbehinds start a match only where a run of its characters starts (or
# where the match before ended), and possessive repeats never go back: one pass over any text.
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

KINDS = ("email", "ip", "card", "phone", "id")
STRETCH = 1024  # code points after which a text is cut at the next place that no match can cross
# Such a place lies behind a blank: a line break or tab, a space that doesn't follow a digit or
# phone punctuation, or one inside a row of numbers too long for a card or phone on either side.
_PHONE_SIZED = r"(?:[0-9][\x20().-]*+){16}"
_CUT = (
    r"[\t-\r]|[^0-9().\x20-]\x20"
    r"|(?:[0-9][\x20-]?+){20}[0-9]*+\x20(?=(?:[0-9][\x20-]?+){20})"
    rf"|{_PHONE_SIZED}[0-9.\x20]*?\.[0-9]{{1,6}}\x20(?=[0-9]{{1,6}}\.)"
)
LEAST_SEEDS = 3  # different seeds a pattern needs
CONFIDENT = 0.8


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The card checksum: every second digit from the right doubled, digit sums divisible by ten."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda acc, i: acc
        + F.element_at(
            F.when(i % 2 == 0, F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))).otherwise(F.array(*map(F.lit, range(10)))),
            F.substring(F.reverse(digits), i, F.lit(1)).cast("int") + 1,
        ),
    )
    return total % 10 == 0


def _is_ip(hit: Column) -> Column:
    return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")


def _is_card(hit: Column) -> Column:
    return F.length(_digits(hit)).between(13, 19) & F.when(F.length(_digits(hit)).between(13, 19), passes_luhn(_digits(hit)))


def _is_phone(hit: Column) -> Column:
    return F.length(_digits(hit)).between(9, 15)


def _spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """``(kind, start, end, hit)`` of each leftmost match that ``keep`` accepts, in code points from 0.

    The text between two matches is read along with the second one, anchored
    where the first ended; lengths add up to places.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.regexp_extract_all(text, F.lit(rf"\G((?s:.*?)){pattern}"), F.lit(1))
    # running ends as text: appending to it is far cheaper than to an array when a text has very many matches
    ends = F.aggregate(
        F.zip_with(gaps, hits, lambda gap, hit: F.length(gap) + F.length(hit)),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, n: F.struct((acc["at"] + n).alias("at"), F.concat(acc["out"], (acc["at"] + n).cast("string"), F.lit(",")).alias("out")),
        lambda acc: F.split(F.rtrim(acc["out"], F.lit(",")), ",").cast("array<int>"),
    )
    placed = F.zip_with(
        ends,
        hits,
        lambda end, hit: F.struct(F.lit(kind).alias("kind"), (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit")),
    )
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,hit:string>>")
    found = F.filter(placed, lambda s: keep(s["hit"])) if keep else placed
    return F.when(text.rlike(pattern), found).otherwise(empty)


def base_spans(text: Column) -> Column:
    """Spans of the four patterns, kind by kind, then by place; null and empty texts have none."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        F.when(F.contains(text, F.lit("@")), _spans(text, EMAIL, "email")).otherwise(F.array()),
        F.when(text.rlike(r"[0-9]\.[0-9]"), _spans(text, IP, "ip", _is_ip)).otherwise(F.array()),
        F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), _spans(text, CARD, "card", _is_card)).otherwise(F.array()),
        F.when(F.contains(text, F.lit("+")), _spans(text, PHONE, "phone", _is_phone)).otherwise(F.array()),
    )


def stretches(text: Column, least: int = STRETCH) -> Column:
    """``text`` cut into an array of whole words that add up to it; every base match lies within one of them.

    What is looked up by place is then looked up in a stretch, so that work grows with the
    length of a text and not with its square.
    """
    cut = F.regexp_extract_all(text, F.lit(rf"(?s).{{{least}}}.*?(?:{_CUT})|.++"), F.lit(0))
    return F.when(F.length(text) > least, cut).otherwise(F.array(text))


def _placed(parts: Column) -> Column:
    """``(text, at)`` of each stretch: itself and the place at which it starts."""
    starts = F.aggregate(parts, F.array(F.lit(0)), lambda at, part: F.concat(at, F.array(F.element_at(at, -1) + F.length(part))))
    return F.slice(F.zip_with(parts, starts, lambda part, at: F.struct(part.alias("text"), at.alias("at"))), 1, F.size(parts))


def _context(before: Column) -> Column:
    """The last two whole words of what stands before a word, lower-cased and without digits; empty where there are fewer."""
    return F.lower(F.regexp_replace(F.regexp_extract(before, r"^(?s:.*)(?<!\S)(\S++\s++\S++)\s++\S*+$", 1), "[0-9]", "0"))


def _text_key(text: str) -> list[Column]:
    """128 bits that tell texts apart."""
    return [F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("k1"), F.xxhash64(F.lit(1), F.coalesce(F.col(text), F.lit(""))).alias("k2")]


def believed_patterns(seen: DataFrame, confident: float = CONFIDENT) -> DataFrame:
    """High-confidence patterns of ``seen(pattern, instance, seed)``: one column, ``pattern``.

    A pattern needs at least ``LEAST_SEEDS`` different instances that are seeds
    or believed by then, so what one pattern reveals can support the next. Each
    round takes one sum over patterns and one maximum over instances; the last
    is the one that reveals no further instance.
    """
    edges = seen.where("pattern != ''").groupBy("pattern", "instance").agg(F.max("seed").alias("seed"))
    # with fewer instances than that, a pattern can't be believed in any round
    useful = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_SEEDS).select("pattern")
    edges = materialise(edges.join(useful, "pattern"), purpose="pattern-graph")
    belief = edges.withColumn("belief", F.col("seed").cast("double"))

    def scored(belief: DataFrame) -> DataFrame:
        known = F.count_if(F.col("belief") > 0)
        return belief.groupBy("pattern").agg(F.when(known >= LEAST_SEEDS, F.avg("belief")).otherwise(0.0).alias("score"))

    known, before = belief.where("belief > 0").count(), -1
    while known > before:
        instances = edges.join(scored(belief), "pattern").groupBy("instance").agg(F.max("score").alias("best"))
        believed = F.greatest(F.col("seed").cast("double"), F.when(F.col("best") >= confident, F.col("best")).otherwise(0.0))
        belief = materialise(edges.join(instances, "instance").select("pattern", "instance", "seed", believed.alias("belief")), purpose="beliefs")
        known, before = belief.where("belief > 0").count(), known
    return scored(belief).where(F.col("score") >= confident).select("pattern")


def _seen_in(part: Column) -> Column:
    """``(start, end, part, instance, pattern, seed)`` of a stretch's entities and of its other words with digits."""
    base, ids = part["base"], part["ids"]

    def seen_at(s: Column, word_start: Column, seed: int) -> Column:
        return F.struct(
            (part["at"] + s["start"]).alias("start"),
            (part["at"] + s["end"]).alias("end"),
            part["nr"].alias("part"),
            F.sha2(s["hit"], 256).alias("instance"),
            _context(F.concat(part["lead"], F.substring(part["text"], F.lit(1), word_start))).alias("pattern"),
            F.lit(seed).alias("seed"),
        )

    def within(s: Column, other: Column) -> Column:
        return (other["start"] <= s["start"]) & (s["start"] < other["end"])

    def word_start(s: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(F.filter(ids, lambda t: within(s, t)), lambda t: t["start"])), s["start"])

    # an entity counts once and as a whole, however many words it has
    whole = F.filter(base, lambda s: ~F.exists(base, lambda b: within(s, b) & ((b["start"] < s["start"]) | (b["end"] > s["end"]))))
    others = F.filter(ids, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.concat(F.transform(whole, lambda s: seen_at(s, word_start(s), 1)), F.transform(others, lambda s: seen_at(s, s["start"], 0)))


def find_personal_data(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), stretch: int = STRETCH) -> DataFrame:
    """Each row's ``keep`` columns with ``k1, k2`` (its text's key), ``base`` and ``more``.

    Both are arrays of ``(kind, start, end, part)``: the spans of the four patterns,
    kind by kind, and identifiers that believed patterns introduce. The latter
    never overlap the former. ``part`` numbers the stretch of the text that a span
    lies in; shorter stretches change no base span. Repeated rows stay; null texts count as empty.
    """
    c = F.coalesce(F.col(text), F.lit(""))
    cut = df.select(*keep, *_text_key(text), stretches(c, stretch).alias("__cut"))
    parts = F.transform(
        _placed(F.col("__cut")),
        lambda part, i: F.struct(
            part["text"].alias("text"),
            part["at"].alias("at"),
            i.alias("nr"),
            # the words that stand before the stretch's first one
            F.regexp_extract(F.coalesce(F.get("__cut", i - 1), F.lit("")), r"^(?s:.*)(?<!\S)((?:\S++\s++){2})$", 1).alias("lead"),
            base_spans(part["text"]).alias("base"),
            _spans(part["text"], WITH_DIGIT, "id").alias("ids"),
        ),
    )
    rows = cut.select(*keep, "k1", "k2", parts.alias("__parts"))

    def of_kind(kind: str) -> Column:
        return F.flatten(
            F.transform(
                "__parts",
                lambda p: F.transform(
                    F.filter(p["base"], lambda s: s["kind"] == kind),
                    lambda s: F.struct(
                        s["kind"].alias("kind"), (p["at"] + s["start"]).alias("start"), (p["at"] + s["end"]).alias("end"), p["nr"].alias("part")
                    ),
                ),
            )
        )

    seen_in = F.flatten(F.transform("__parts", _seen_in))
    any_seen = F.exists("__parts", lambda p: F.size(p["base"]) + F.size(p["ids"]) > 0)
    base = F.concat(*map(of_kind, KINDS[:4]))
    found = materialise(rows.select(*keep, "k1", "k2", base.alias("base"), F.when(any_seen, seen_in).alias("ids")), purpose="spans")

    seen = found.where("ids is not null").select("k1", "k2", F.inline("ids"))
    patterns = believed_patterns(seen.select("pattern", "instance", "seed"))
    new = seen.where("seed = 0").join(patterns, "pattern").select("k1", "k2", "start", "end", "part").distinct()
    spans = new.groupBy("k1", "k2").agg(
        F.sort_array(F.collect_list(F.struct(F.lit("id").alias("kind"), "start", "end", "part"))).alias("more")  # of one text
    )
    return found.drop("ids").join(spans, ["k1", "k2"], "left").withColumn("more", F.coalesce("more", F.array()))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; spans that overlap count as one."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    done = F.aggregate(
        in_order,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= acc["at"],
                F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")),
            ).otherwise(acc["out"]).alias("out"),
        ),
    )
    return F.when(F.size(spans) > 0, F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))).otherwise(text)


def without_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with all spans in ``text`` replaced by their kind; rows, repeats and other columns stay."""
    found = find_personal_data(df, text, keep=())
    spans = found.select("k1", "k2", F.concat("base", "more").alias("spans")).where(F.size("spans") > 0).dropDuplicates(["k1", "k2"])
    by_part = spans.select("k1", "k2", F.inline("spans")).groupBy("k1", "k2", "part").agg(F.collect_list(F.struct("kind", "start", "end")).alias("spans"))
    by_text = by_part.groupBy(F.col("k1").alias("__k1"), F.col("k2").alias("__k2")).agg(
        F.map_from_entries(F.collect_list(F.struct("part", "spans"))).alias("__spans")
    )
    keyed = df.select("*", *[k.alias(f"__{n}") for k, n in zip(_text_key(text), ("k1", "k2"))])
    joined = keyed.join(by_text, ["__k1", "__k2"], "left")
    cut = joined.withColumn("__cut", F.when(F.col("__spans").isNotNull(), stretches(F.col(text))))

    def clean(part: Column, i: Column) -> Column:
        def moved(s: Column) -> Column:
            return F.struct(s["kind"].alias("kind"), (s["start"] - part["at"]).alias("start"), (s["end"] - part["at"]).alias("end"))

        own = F.try_element_at("__spans", i)
        return F.when(own.isNotNull(), redacted(part["text"], F.transform(own, moved))).otherwise(part["text"])

    redone = F.when(F.col("__cut").isNotNull(), F.array_join(F.transform(_placed(F.col("__cut")), clean), "")).otherwise(F.col(text))
    return cut.withColumn(text, redone).select(*df.columns)


def with_length(df: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``df`` with column ``length``, if it has one, set to the code points of ``text``."""
    return df.withColumn(length, F.length(text).cast(df.schema[length].dataType)) if length in df.columns else df


def documents_searched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select(
        "doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.concat("base", "more")).alias("spans")
    )
