"""Property checks on generated inputs."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kaiji.functions.columns import clean_number
from kaiji.operators import resolve

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


words = st.text(alphabet="abcアイ若葉", min_size=1, max_size=12)


@SLOW
@given(keys=st.lists(words, min_size=1, max_size=12, unique=True),
       names=st.lists(words, min_size=1, max_size=12, unique=True),
       cutoff=st.sampled_from([70, 85, 95]))
def test_similarity_join_equals_all_pairs(spark, keys, names, cutoff):
    expected = {(a, b) for a in keys for b in names if 200 * _lcs(a, b) >= cutoff * (len(a) + len(b))}
    kdf = spark.createDataFrame([(k,) for k in keys], "lookupKey string")
    mdf = spark.createDataFrame([(n, "E", None) for n in names], "normalizedName string, edinetCode string, secCode string")
    got = {(r["lookupKey"], r["normalizedName"]) for r in resolve.fuzzy_candidates(kdf, mdf, cutoff).collect()}
    assert got == expected


def _python_number(text, places):
    if text is None:
        return None
    s = text.replace(",", "")
    digits = "0123456789"
    body = s[1:] if s[:1] in "+-" else s
    whole, _, frac = body.partition(".")
    if not body or body == "." or any(c not in digits for c in whole + frac) or body.count(".") > 1:
        return None
    try:
        value = Decimal(s).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if len(value.as_tuple().digits) <= 8 else None


numerals = st.one_of(
    st.none(),
    st.from_regex(r"\A[+-]?[0-9]{0,4}(,[0-9]{3})?(\.[0-9]{0,7})?\Z"),
    st.text(alphabet="0123456789.,-+－１ a", max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(numerals, min_size=30, max_size=60))
def test_ratio_cleaning_equals_decimal_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(clean_number("v", "decimal(8,5)")).collect()]
    assert got == [_python_number(v, 5) for v in values]
