"""Indian digit grouping and amounts in words against a plain Python implementation."""

from decimal import ROUND_FLOOR, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.formats import ONES, TENS, indian_grouping, rupees_in_words


def group(amount: Decimal) -> str:
    text = f"{amount:.2f}"
    sign, text = ("-", text[1:]) if text.startswith("-") else ("", text)
    whole, frac = text.split(".")
    if len(whole) > 3:
        head, tail = whole[:-3], whole[-3:]
        pairs = []
        while len(head) > 2:
            pairs.insert(0, head[-2:])
            head = head[:-2]
        whole = ",".join([head] + pairs + [tail])
    return f"{sign}{whole}.{frac}"


def below_hundred(n: int) -> list[str]:
    if n == 0:
        return []
    if n < 20:
        return [ONES[n - 1]]
    return [TENS[n // 10 - 2]] + ([ONES[n % 10 - 1]] if n % 10 else [])


def below_thousand(n: int) -> list[str]:
    return ([ONES[n // 100 - 1], "Hundred"] if n >= 100 else []) + below_hundred(n % 100)


def below_crore(n: int) -> list[str]:
    out = []
    if n // 100_000:
        out += below_hundred(n // 100_000) + ["Lakh"]
    if (n // 1000) % 100:
        out += below_hundred((n // 1000) % 100) + ["Thousand"]
    return out + below_thousand(n % 1000)


def words(amount: Decimal):
    n = int((amount + Decimal("0.5")).to_integral_value(rounding=ROUND_FLOOR))
    if n < 0:
        return None
    if n == 0:
        return "Zero Only"
    out = (below_crore(n // 10_000_000) + ["Crore"] if n // 10_000_000 else []) + below_crore(n % 10_000_000)
    return " ".join(out) + " Only"


amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("9999999999.99"), places=2,
                      allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(amounts, min_size=1, max_size=40))
def test_formats_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a decimal(12,2)")
    rows = df.select("a", indian_grouping(F.col("a")).alias("g"), rupees_in_words(F.col("a")).alias("w")).collect()
    for r in rows:
        assert r.g == group(r.a)
        assert r.w == words(r.a)
