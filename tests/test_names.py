"""Company-name match keys."""

import pytest

from kaiji.functions.names import normalize_names

# Invented company names, with the keys they must produce.
CASES = [
    ("㈱若葉商事", "若葉商事"),
    ("若葉商事 株式会社", "若葉商事"),
    ("ＡＢＣ・テック１（東京）", "abcテック1"),
    ("ｱｵｿﾞﾗ電氣", "アオゾラ電気"),
    ("A&amp;B Co., Ltd.", "a&bcoltd"),
    ("青空工業第一種優先株式", "青空工業"),
    ("NORTH FUND（常任代理人 株式会社若葉銀行）", "若葉銀行"),
    ("NORTH FUND（常任代理人：若葉銀行）", "若葉銀行"),
    ("青空工業従業員持株会", ""),
    ("若葉信託銀行株式会社", ""),
    ("医療法人青空会", ""),
    (None, ""),
    ("  青空ﾊﾟﾙﾌﾟ(株) ", "青空パルプ"),
    ("若葉相互会社", "若葉相互会社"),
    ("ヱビス條件", "エビス条件"),
    ("A&#38;B", "a&b"),
    ("NORTH FUND（常任代理人 若葉信託銀行株式会社）", ""),
    ("SOUTH FUND（常任代理人 ：　株式会社青空証券）", "青空証券"),
]


@pytest.mark.parametrize("name,key", CASES)
def test_normalize(spark, name, key):
    df = spark.createDataFrame([(name,)], "name string")
    assert normalize_names(df, "name").collect()[0]["normalizedName"] == key


def test_legal_form_position_width_and_case_do_not_matter(spark):
    names = ["株式会社青空ＴＥＣＨ", "青空tech株式会社", "青空 Tech", "（株）青空ｔｅｃｈ"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    keys = {r["normalizedName"] for r in normalize_names(df, "name").collect()}
    assert keys == {"青空tech"}
