"""Print formats for money: Indian digit grouping and amounts in Indian English words.

Both are column expressions, so they run inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number words used on invoices: one to nineteen, then the tens from twenty to ninety.
ONES = ("One", "Two", "Three", "Four", "Five", "Six", "Seven", "Eight", "Nine", "Ten", "Eleven",
        "Twelve", "Thirteen", "Fourteen", "Fifteen", "Sixteen", "Seventeen", "Eighteen", "Nineteen")
TENS = ("Twenty", "Thirty", "Forty", "Fifty", "Sixty", "Seventy", "Eighty", "Ninety")


def indian_grouping(amount: Column, scale: int = 2) -> Column:
    """Text of ``amount`` with ``scale`` decimals, grouped as 1,23,45,678.50 (last three, then pairs)."""
    text = amount.cast(f"decimal(38,{scale})").cast("string")
    end = r"\." if scale > 0 else "$"
    return F.regexp_replace(text, r"(\d)(?=(\d\d)*\d{3}" + end + ")", "$1,")


def _word(words: tuple[str, ...], index: Column) -> Column:
    """``words[index - 1]`` for a 1-based index."""
    return F.element_at(F.array(*[F.lit(w) for w in words]), index.cast("int"))


def _below_hundred(n: Column) -> Column:
    tens = F.floor(n / 10)
    unit = n % 10
    return (F.when(n == 0, F.lit(None).cast("string"))
            .when(n < 20, _word(ONES, n))
            .otherwise(F.concat_ws(" ", _word(TENS, tens - 1),
                                   F.when(unit > 0, _word(ONES, unit)))))


def _below_thousand(n: Column) -> Column:
    hundreds = F.floor(n / 100)
    return F.concat_ws(" ", F.when(hundreds > 0, F.concat(_word(ONES, hundreds), F.lit(" Hundred"))),
                       _below_hundred(n % 100))


def _below_crore(n: Column) -> Column:
    """Words for 0 <= n < 1,00,00,000 with Lakh and Thousand; NULL for 0."""
    lakh = F.floor(n / 100_000)
    thousand = F.floor(n / 1000) % 100
    rest = n % 1000
    words = F.concat_ws(
        " ",
        F.when(lakh > 0, F.concat(_below_hundred(lakh), F.lit(" Lakh"))),
        F.when(thousand > 0, F.concat(_below_hundred(thousand), F.lit(" Thousand"))),
        F.when(rest > 0, _below_thousand(rest)))
    return F.when(n > 0, words)


def rupees_in_words(amount: Column) -> Column:
    """Whole rupees (halves rounded up) in words with Crore, Lakh and Thousand, then ' Only'.

    A crore count of a hundred or more is itself spelled with Lakh and Thousand. 0 gives
    'Zero Only'; a negative amount gives NULL.
    """
    n = F.floor(amount + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")
    crore = F.floor(n / 10_000_000)
    words = F.concat_ws(" ", F.when(crore > 0, F.concat(_below_crore(crore), F.lit(" Crore"))),
                        _below_crore(n % 10_000_000))
    return (F.when(n < 0, F.lit(None).cast("string"))
            .when(n == 0, F.lit("Zero Only"))
            .otherwise(F.concat(words, F.lit(" Only"))))
