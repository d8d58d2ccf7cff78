"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs reject good texts of a language with long words, or of a source that likes lists. Here
every group of language and source has its own fences, taken from quantile sketches of its documents.
Sketches merge, so there are fences for each language and for the whole corpus too. The fewer documents a group
has, the more its fences lean on those of its language, and these on those of the corpus, except for what
depends on the language itself. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.columns import among_own_columns, once
from postlens.session import fresh_output_dir
from postlens.sources.store import write_and_read

BLANK = r"\x20\x09-\x0D"
WINDOW = 8

#: Measures with the narrowest quartile distance that counts, and whether low values are odd too.
RULES = {
    "word_length": (0.4, True),
    "symbol_share": (0.01, False),
    "duplicate_line_share": (0.15, False),
    "repeated_word_share": (0.1, False),
    "capital_share": (0.05, False),
}

#: Measures that differ by language and script. Other languages say nothing about them.
OF_LANGUAGE = ("word_length", "capital_share")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in ``words``."""

    def covered(at: Column) -> Column:
        # Each window adds the words up to the next repeated window's start, or all of its own.
        steps = F.transform(at, lambda a, i: F.least(
            F.lit(window), F.coalesce(F.get(at, i + 1) - a, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def positions(pairs: Column) -> Column:
        same = F.filter(pairs, lambda pair, i: (F.get(pairs, i - 1)["hash"] == pair["hash"])
                        | (F.get(pairs, i + 1)["hash"] == pair["hash"]))
        return F.sort_array(F.transform(same, lambda pair: pair["at"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeated, once(once(pairs, positions), covered)).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) > window, once(hashes, count)).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; null has no words.

    ``n_words`` words between blanks, ``word_chars`` their characters, ``n_symbols`` of ``#*$%&|<>``,
    ``n_lines`` lines with a word, ``n_dup_lines`` of them equal to an earlier one,
    ``n_repeat_words`` words in windows of eight that occur twice or more, ``n_capitals``.
    """
    return once(F.coalesce(text, F.lit("")), _text_measures)


def _text_measures(value: Column) -> Column:
    words = F.filter(F.split(value, f"[{BLANK}]+"), lambda word: word != "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    of_words = once(words, lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeated")))
    of_lines = once(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    symbols = F.length(F.regexp_replace(value, r"[^#*$%&|<>]+", ""))
    capitals = F.length(F.regexp_replace(value, r"\P{Lu}+", ""))
    return once(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda m: F.struct(
        m["words"]["n"].cast("long").alias("n_words"), m["words"]["chars"].cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), m["lines"]["n"].cast("long").alias("n_lines"),
        m["lines"]["repeated"].cast("long").alias("n_dup_lines"),
        m["words"]["repeated"].cast("long").alias("n_repeat_words"), capitals.cast("long").alias("n_capitals")))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``measures``, the :func:`text_measures` of every row."""
    return docs.withColumn("measures", text_measures(F.col(text)))


def base_failed(m: Column, min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """True for measures of texts that are too short or repeat themselves too much in any language."""
    return (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])


def _values(m: Column) -> dict[str, Column]:
    words, chars = F.nullif(m["n_words"], F.lit(0)), F.nullif(m["word_chars"], F.lit(0))
    return {
        "word_length": m["word_chars"] / words,
        "symbol_share": m["n_symbols"] / chars,
        "duplicate_line_share": m["n_dup_lines"] / F.nullif(m["n_lines"], F.lit(0)),
        "repeated_word_share": m["n_repeat_words"] / words,
        "capital_share": m["n_capitals"] / chars,
    }


def fences(measured: DataFrame, lang: str = "lang", source: str = "source", min_rows: int = 200,
           shared_rows: int = 50, width: float = 3.0) -> DataFrame:
    """``(lang, source, fences)``: for each group the lowest and highest value of every rule.

    A fence is ``width`` quartile distances beyond the quartiles. Documents that fail the base rules
    don't count. Fences that rest on fewer than ``min_rows`` documents are the wider the fewer these are. Those of a
    language are averaged with those of all documents, which weigh as much as ``shared_rows`` of its own, and
    those of a group likewise with those of its language. Word lengths and capitals of other languages don't
    count. Null is a language or source like any other.
    """
    values = _values(F.col("measures"))
    good = measured.where(~base_failed(F.col("measures"))).select(
        F.col(lang).alias("lang"), F.col(source).alias("source"), *[v.cast("double").alias(k) for k, v in values.items()])
    groups = good.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k).alias(k) for k in values])
    groups = write_and_read(measured.sparkSession, groups, fresh_output_dir(measured.sparkSession, "quality-sketches"))

    def merged(*by: str) -> DataFrame:
        return groups.groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in values])

    def limits(sketches: DataFrame, name: str, *by: str) -> DataFrame:
        found = []
        for rule, (least, both) in RULES.items():
            low, high = (F.kll_sketch_get_quantile_double(F.col(rule), F.lit(q)) for q in (0.25, 0.75))
            unsure = F.sqrt(F.greatest(F.lit(1.0), min_rows / F.col("n")))
            reach = width * unsure * F.greatest(high - low, F.lit(least))
            found.append(F.struct((low - reach if both else F.lit(float("-inf"))).alias("low"),
                                  (high + reach).alias("high")).alias(rule))
        return sketches.select(*by, "n", F.struct(*found).alias(name))

    def lean(own: str, shared: str, n: str, alone: tuple[str, ...] = ()) -> Column:
        """Fences between ``own`` ones and ``shared`` ones, or those there are. Rules in ``alone`` don't share."""
        weight = F.col(n) / (F.col(n) + shared_rows)

        def side(rule: str, name: str) -> Column:
            mine, theirs = F.col(f"{own}.{rule}.{name}"), F.col(f"{shared}.{rule}.{name}")
            both = mine if rule in alone else weight * mine + (1 - weight) * theirs
            return F.coalesce(both, mine, theirs).alias(name)

        return F.struct(*[F.struct(side(rule, "low"), side(rule, "high")).alias(rule) for rule in RULES])

    whole = limits(merged().where(F.col("n") > 0), "of_all").drop("n").withColumn("one", F.lit(1))
    by_lang = limits(merged("lang"), "of_lang", "lang").alias("l")
    own = limits(groups, "own", "lang", "source").alias("o")
    asked = measured.select(F.col(lang).alias("lang"), F.col(source).alias("source")).distinct()
    asked = asked.withColumn("one", F.lit(1)).join(F.broadcast(whole), "one", "left").alias("a")  # one row at most
    joined = (asked.join(by_lang, F.col("a.lang").eqNullSafe(F.col("l.lang")), "left")
              .join(own, F.col("a.lang").eqNullSafe(F.col("o.lang")) & F.col("a.source").eqNullSafe(F.col("o.source")),
                    "left"))
    joined = joined.select("a.lang", "a.source", "own", F.col("o.n").alias("n"),
                           lean("of_lang", "of_all", "l.n", OF_LANGUAGE).alias("shared"))
    return joined.select("lang", "source", lean("own", "shared", "n").alias("fences"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", keep_text: bool = True,
          min_rows: int = 200, width: float = 3.0) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules and lies within all fences of its group. The measured documents
    are stored once, so texts are read once; without ``keep_text`` the text is left out. Columns of ``docs`` with
    the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    measured = measure(docs, text).drop("base_failed", "kept")
    measured = measured if keep_text else measured.drop(text)
    measured = write_and_read(spark, measured, fresh_output_dir(spark, "quality-measures"))
    # Sketches pick at random, so the fences are stored: every later use sees the same ones.
    limits = write_and_read(spark, fences(measured, lang, source, min_rows, width),
                            fresh_output_dir(spark, "quality-fences")).alias("f")
    within = F.lit(True)
    for rule, value in _values(F.col("measures")).items():
        within = within & F.coalesce(value.between(F.col(f"f.fences.{rule}.low"), F.col(f"f.fences.{rule}.high")),
                                     F.lit(True))
    failed = base_failed(F.col("measures"))
    same = F.col(f"d.{lang}").eqNullSafe(F.col("f.lang")) & F.col(f"d.{source}").eqNullSafe(F.col("f.source"))
    return measured.alias("d").join(limits, same, "left").select(
        "d.*", failed.alias("base_failed"), (~failed & within).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, which ``options`` go to. All columns keep their values."""
    return among_own_columns(docs, lambda own, name: judge(own, name(text), name(lang), name(source), **options).where("kept"))
