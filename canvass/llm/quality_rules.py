"""Line-first quality rules for documents, as DataFrame expressions only.

Each line of a text is judged on its own: blank lines, menus, boilerplate notices and lines made
of symbols or shouting are removed. Of a line that has a notice among other text, only the sentences
with the notice go. A document is then rejected when the removal takes too much
of it, when it is very short, or when it keeps repeating the same word sequences. All rules are
built-in functions over one row, so there is no shuffle and a row needs memory for its own text
only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.tables import corpus_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Notices about the site or its terms rather than its content, in lower case.
BOILERPLATE = (
    "cookie policy", "cookie settings", "privacy policy", "terms of use", "terms of service",
    "all rights reserved", "enable javascript", "subscribe to", "sign up for", "click here",
    "lorem ipsum", "licensed under", "released under")
#: A longer sentence only mentions such a phrase.
NOTICE_CHARS = 300
SENTENCE_GAP = r"(?<=[.!?])\s+"
#: Entries of a menu on one line, and a short line that opens with a menu word.
SEPARATORS = ("|", "»", "›")
MENU_ENTRIES = r"([|»›][^|»›.]{0,40}){3}"
MENU_WORD = (r"(?i)^\s*(home|menu|search|log ?in|sign ?in|next|previous|back to top|share|skip to)"
             r"\b.{0,30}$")
#: Marks that running text has only now and then: ``!!``, ``%%%``, ``word###``.
NOISE_MARK = r"[!?]{2,}|[#*$%&<>]{2,}"
SENTENCE_END = tuple(".!?:;,…\"'”’»)]")


def _any_in(body: Column, phrases: tuple[str, ...]) -> Column:
    found = F.contains(body, F.lit(phrases[0]))
    for phrase in phrases[1:]:
        found = found | F.contains(body, F.lit(phrase))
    return found


def _without_notices(line: Column) -> Column:
    """``line`` without the sentences that are notices; empty if they are most of it."""
    others = F.array_join(F.filter(F.split(line, SENTENCE_GAP), lambda s: (
        F.length(s) > NOTICE_CHARS) | ~_any_in(F.lower(s), BOILERPLATE)), " ")
    rest = F.when(2 * F.length(others) >= F.length(line), others).otherwise("")
    return F.when(_any_in(F.lower(line), BOILERPLATE), rest).otherwise(line)


def _line_passes(line: Column, noise_per_char: float, max_bare_words: int) -> Column:
    """True for a line of running text. The columns ``has_*`` say whether the document has any
    candidate for a rule, so most lines are judged without its pattern."""
    last = F.substring(F.rtrim(line), -1, 1)
    many_words = rf"^\s*(\S+\s+){{{max_bare_words}}}\S"
    marks = F.regexp_count(line, F.lit(NOISE_MARK))
    return ((last.isin(*SENTENCE_END) | line.rlike(many_words))
            & ~line.rlike(MENU_WORD)
            & ~(F.col("has_menu") & line.rlike(MENU_ENTRIES))
            & (~F.col("has_marks") | (marks <= F.length(line) * F.lit(noise_per_char))))


def _three_word_windows(hashes: Column, n_words: Column) -> Column:
    """``(hash, position)`` of every window of three words, sorted; null below three words."""
    windows = F.transform(
        F.sequence(F.lit(0), n_words - 3),
        lambda i: F.struct(F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1),
                                      F.get(hashes, i + 2)).alias("h"), i.alias("i")))
    return F.when(n_words >= 3, F.sort_array(windows))


def apply_quality_rules(docs: DataFrame, text: str = "text", max_lost: float = 0.5,
                        min_words: int = 50, max_repeated_pct: int = 50,
                        noise_per_char: float = 0.03, max_bare_words: int = 4) -> DataFrame:
    """``docs`` with the measures, the cleaned text and the verdict of each document.

    Added columns (existing columns of these names are replaced):

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
      with a word that equal an earlier line), ``n_repeat_words`` (words inside a three-word
      window that the text has twice or more);
    * ``cleaned_text``: the lines that pass, without notices, and ``lost``: the share of word-bearing characters
      that were removed;
    * ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_pct`` percent
      of them repeated; ``kept``: not ``base_failed`` and ``lost`` at most ``max_lost``.

    A null or empty text has no words: its counts are 0, ``base_failed`` is true, ``kept`` false.
    """
    work = {c: F.col(c) for c in docs.columns}
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.struct(*work.values()).alias("row"), body.alias("body"),
                        F.lower(body).alias("lowered"),
                        F.array_remove(F.split(body, SPACE), "").alias("words"),
                        F.split(body, "\n").alias("lines"))
    hashed = split.select(
        "row", "body", F.size("words").alias("n"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("body", F.lit(SYMBOLS)).alias("n_symbols"),
        _any_in(F.col("body"), SEPARATORS).alias("has_menu"),
        _any_in(F.col("lowered"), BOILERPLATE).alias("has_notice"),
        _any_in(F.col("body"), ("!!", "??", "!?", "?!")).alias("has_shouts"))
    hashed = hashed.withColumn("has_marks", F.col("has_shouts") | (F.col("n_symbols") > 1))
    windowed = hashed.select(
        "row", "n", "word_chars", "n_symbols", "lines",
        _three_word_windows(F.col("hashes"), F.col("n")).alias("windows"),
        F.filter(F.when(F.col("has_notice"), F.transform("lines", _without_notices)).otherwise(
            F.col("lines")), lambda x: _line_passes(x, noise_per_char, max_bare_words))
        .alias("good"))
    repeated = F.filter("windows", lambda x, j: (
        (x["h"] == F.get("windows", j - 1)["h"]) | (x["h"] == F.get("windows", j + 1)["h"])))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    measured = windowed.select(
        "row", "n", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.coalesce(F.when(F.col("n") >= 3, F.size(covered)), F.lit(0)).alias("n_repeat_words"),
        F.array_join("good", "\n").alias("cleaned_text"),
        F.length(F.array_join("lines", "\n")).alias("all_chars"))
    lost = F.when(F.col("all_chars") > 0,
                  1 - F.length("cleaned_text") / F.col("all_chars")).otherwise(F.lit(0.0))
    failed = ((F.col("n") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n")))
    added = {
        "n_words": F.col("n").cast("long"), "word_chars": F.col("word_chars").cast("long"),
        "n_symbols": F.col("n_symbols").cast("long"),
        "n_dup_lines": F.col("n_dup_lines").cast("long"),
        "n_repeat_words": F.col("n_repeat_words").cast("long"),
        "cleaned_text": F.col("cleaned_text"), "lost": lost, "base_failed": failed,
        "kept": ~failed & (lost <= max_lost),
    }
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return measured.select(*kept, *[c.alias(n) for n, c in added.items()])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and the verdict of every document in ``documents``."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost")
