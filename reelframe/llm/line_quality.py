"""Quality rules that clean a text line by line before they judge it.

Lines that look like navigation, boilerplate or unfinished fragments are
removed. A document that loses too much of its text that way is rejected, and
so is one with too few words or too many repeated passages. Everything is
evaluated inside each row with built-in functions, so nothing is shuffled.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.llm.text import WORD, let, on_one_line, pairs_of_neighbours, whole, word_chars, words_of

# Phrases of page furniture by language. They condemn short lines only: a long
# paragraph may well be about privacy policies.
BOILERPLATE = {
    "en": (
        "accept all cookies",
        "all rights reserved",
        "click here",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "read more",
        "share this",
        "sign up for",
        "terms of service",
        "terms of use",
        "we use cookies",
    ),
    "fr": ("accepter les cookies", "cliquez ici", "lire la suite", "politique de confidentialité", "tous droits réservés"),
    "de": ("alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "hier klicken", "nutzungsbedingungen"),
    "es": ("aceptar cookies", "haga clic aquí", "leer más", "política de privacidad", "todos los derechos reservados"),
    "ar": ("جميع الحقوق محفوظة", "سياسة الخصوصية"),
    "hi": ("गोपनीयता नीति", "सर्वाधिकार सुरक्षित"),
    "th": ("นโยบายความเป็นส่วนตัว", "สงวนลิขสิทธิ์"),
    "ur": ("جملہ حقوق محفوظ", "رازداری کی پالیسی"),
    "zh": ("版权所有", "隐私政策"),
}
# Sentence marks of Latin, Cyrillic and Greek, Arabic, Indic, Ethiopic, Armenian,
# Khmer and Burmese scripts, which a blank follows, and wide ones, which none does.
SENTENCE_MARKS = ".!?…:;" + "؟؛۔" + "।॥" + "።፧" + "։" + "។៕" + "။"
WIDE_MARKS = "。！？；："
SHORT_LINE = 25
REPEAT_WINDOW = 8


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight that occur twice or more.

    Hashes of 2, 4 and then 8 words are built from each other. Positions
    are sorted by hash, so that equal windows are neighbours.
    """

    def covered(starts: Column) -> Column:
        gaps = pairs_of_neighbours(starts, lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW)))
        return F.aggregate(gaps, F.lit(REPEAT_WINDOW), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        equal = let(
            placed,
            lambda p: pairs_of_neighbours(p, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        )
        return F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))

    def count(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(repeated(windows), covered)
        )

    def doubled(hashes: Column, step: int) -> Column:
        def joined(h: Column) -> Column:
            count = F.greatest(F.size(h) - step, F.lit(0))
            return F.zip_with(F.slice(h, F.lit(1), count), F.slice(h, F.lit(step + 1), count), lambda a, b: F.xxhash64(a, b))

        return let(hashes, joined)

    hashes = words
    for step in (1, 2, 4):
        hashes = doubled(hashes, step)
    return let(hashes, count)


def keeps_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules.

    A line needs a sentence mark at its end or followed by a blank. Thai and Lao
    have none; there a long stretch without a blank shows a sentence, as the items of a
    menu are short. A line must not have two or more menu separators or runs of symbols, one for every three
    words, and a short line must not hold a boilerplate phrase.
    """
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    marks = "(?<= )[|»›•·](?= )|[#*$%&<>]{2,}"
    noise = line.rlike("[|»›•·#*$%&<>]") & (F.regexp_count(line, F.lit(marks)) * 3 >= F.greatest(spaces + 1, F.lit(6)))
    sentence = (
        line.rlike(rf"""[{SENTENCE_MARKS}]["'”’»)\]*]*(\s|$)""")
        | line.rlike(f"[{WIDE_MARKS}]")
        | line.rlike(r"[\p{IsThai}\p{IsLao}]{20,}")
    )
    furniture = (spaces < SHORT_LINE) & F.lower(line).rlike("|".join(chain.from_iterable(BOILERPLATE.values())))
    return sentence & ~noise & ~furniture


def assess(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_kept_percent: int = 50,
    carry: str | None = None,
) -> DataFrame:
    """One row per input row: the measures, the verdict and the cleaned text.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, kept_chars (letters of words on the
    lines that stay) and cleaned_text. A null or blank text has no words and is
    rejected for it. Lines without words are dropped from the cleaned text and
    cost nothing. Equal rows get equal results, and no rows give no rows.
    Columns of `docs` other than the id, the text and `carry`, which is passed
    on, are ignored.
    """
    text = whole(text_col)
    carried = [carry] if carry else []
    measured = docs.select(
        F.col(id_col).alias("doc_id"),
        *carried,
        let(
            on_one_line(text),
            lambda flat: F.struct(
                word_chars(flat).alias("chars"),
                let(
                    words_of(flat),
                    lambda words: F.struct(F.size(words).alias("n"), _repeated_words(words).alias("repeated")),
                ).alias("words"),
            ),
        ).alias("all"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(
            F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)),
            lambda lines: F.struct(
                (F.size(lines) - F.size(F.array_distinct(lines))).alias("duplicates"),
                F.array_join(F.filter(lines, keeps_line), "\n").alias("kept"),
            ),
        ).alias("lines"),
    )
    return (
        measured.select(
            "doc_id",
            *carried,
            F.col("all.words.n").cast("long").alias("n_words"),
            F.col("all.chars").alias("word_chars"),
            "n_symbols",
            F.col("lines.duplicates").cast("long").alias("n_dup_lines"),
            F.col("all.words.repeated").cast("long").alias("n_repeat_words"),
            word_chars(on_one_line(F.col("lines.kept"))).alias("kept_chars"),
            F.col("lines.kept").alias("cleaned_text"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("kept_chars") >= min_kept_percent * F.col("word_chars")))
    )
