"""Decontamination, archives, surrogates, secrets and language identification."""

import itertools
import random

import brute
import pytest
import zstandard
from pyspark.sql import functions as F

from kaiji.llm import decontamination, language, secret_scan, surrogates, web_archive
from kaiji.session import fresh_dir


def test_contamination(spark, docs, no_docs, rows):
    texts = [text for _, text in rows if text]
    items = [(1, " ".join(texts[7].split()[20:50])), (2, texts[-4]), (3, "two-words"), (4, None), (5, "!"), (10, texts[7][:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = brute.contamination(rows, items)
    for block_bytes in (1 << 20, 300):
        found = decontamination.contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, {i for s in r.spans for i in range(s["from"], s["to"])}, r["items"]) for r in found} == expected
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {doc_id for doc_id, (_, hit, _) in expected.items() if not hit}
    assert decontamination.contamination(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_archives(spark):
    page = "<p>made up for the test</p>" * 20
    rows = [(4, "http://a.test/\n", page), (2, None, page), (3, "http://b.test", None), (9, "http://c.test", ""), (7, "x", "é" * 70_000)]
    rows += [(100 + i, f"http://d.test/{i}", f"<html>{i * 7919}</html>" * 30) for i in range(40)]
    path = fresh_dir(spark, "archive-test")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2025-01-01T00:00:00Z")
    found = {int(r.record_id.removeprefix("urn:page:")): r for r in web_archive.read_archives(spark, path).collect()}
    assert {r.problem for r in found.values()} == {None} and len(found) == len(rows)
    assert (found[4].record_type, found[4].refers_to, found[2].record_type) == ("revisit", "urn:page:2", "response")
    assert (found[9].refers_to, found[4].payload_bytes) == ("urn:page:3", len(page))
    assert bytes(found[7].payload).decode() == "é" * 70_000


def test_damaged_and_foreign_archives():
    """The reader takes a compressed dictionary and says what is wrong with a record."""
    pages = [f"<html><body>page {i} {'of the test ' * (i % 9)}</body></html>".encode() * 4 for i in range(400)]
    trained = zstandard.train_dictionary(4_096, pages, k=256, d=8)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    good = web_archive.record(1, "u", pages[1], None, "2025-01-01T00:00:00Z")
    frames = [zstandard.ZstdCompressor(dict_data=trained).compress(data) for data in (good, good.replace(b"Content-Length: 2", b"Content-Length: 9"), good)]
    start = web_archive.DICTIONARY_MAGIC.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
    whole = [data for data, problem in web_archive.read_records(memoryview(start + b"".join(frames)))]
    assert whole[0] == good and web_archive.parse_record(good)["payload"] == pages[1]
    cut = list(web_archive.read_records(memoryview(start + b"".join(frames)[:-5])))
    assert cut[0][0] == good and cut[-1][0] is None and cut[-1][1]


def test_surrogates(spark):
    """The persons, numbers and addresses are made up for the test."""
    text = "Anna Schmidt (anna.schmidt@mail4.example.com, +1 (017) 555-7713) paid with 4111 1111 1111 1111 from 10.0.0.1; ANNA SCHMIDT again"
    rows = spark.createDataFrame([(1, text), (2, "card 4111111111111111, call 017-555-7713"), (3, None), (4, "3.14 on 2024-05-06")], "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(rows, b"key").collect()}
    new = [e.surrogate for e in found[1].entities]
    assert [e.kind for e in found[1].entities] == ["person", "email", "phone", "card", "ip", "person"]
    assert new[0].upper() == new[5] and new[0].split()[0].lower() in surrogates.GIVEN_NAMES[0]
    assert not any(part in found[1].text for part in ("Schmidt", "schmidt", "555-7713", "4111 1111", "10.0.0.1"))
    assert [e.surrogate.replace(" ", "") for e in found[2].entities] == [new[3].replace(" ", ""), new[2][4:].replace("(", "").replace(") ", "-")]
    digits = new[3].replace(" ", "")
    assert int(digits[-1]) == surrogates._check_digit(digits[:-1])
    assert (found[3].text, found[4].text) == (None, "3.14 on 2024-05-06")


def test_surrogates_stay_distinct(spark):
    pick = random.Random(3)
    rows = [(f"{a}{b}.{i}@x{i % 7}.test and {pick.randrange(10**15, 10**16)} and 1.2.{i % 256}.{i % 9}",) for i, (a, b) in enumerate((a, b) for a in "abcdefg" for b in "aeiou")]
    replaced = surrogates.replace_personal_data(spark.createDataFrame(rows * 2, "text string"), b"key")
    assert surrogates.checked(replaced).count() == 70
    merged = replaced.withColumn("entities", F.transform("entities", lambda e: e.withField("surrogate", F.lit("same"))))
    assert {r.kind for r in surrogates.collisions(merged).collect()} == {"email", "card", "ip"}
    with pytest.raises(ValueError, match="several entities"):
        surrogates.checked(merged)
    permute = surrogates.Permutation(b"key")
    for size in (2, 3, 10, 97, 1_000):
        values = [permute("test", value, size) for value in range(size)]
        assert sorted(values) == list(range(size)) and all(value != i for i, value in enumerate(values))


def test_persons_stay_distinct(spark):
    """Listed, unlisted and Korean names, all made up; every name of four letters that some listed one could become."""
    permute = surrogates.Permutation(b"key")
    names = ["".join(letters) for letters in itertools.product("aeiou", "bcdfghjklmnpqrstvwxyz", "bcdfghjklmnpqrstvwxyz", "aeiou")]
    found = {surrogates._person(permute, f"Dr {name.title()}") for name in names}
    assert len(found) == len(names) and {"anna", "emma"} <= set(names)
    people = ["Dr Céline", "Dr Omge", "Dr 김민준", "Dr 이서연", "Dr 박지훈", "Dr 王伟", "Dr 王芳", "Dr משה", "Dr דוד", "Dr Արամ", "Dr Դավիթ", "Dr አበበ", "Dr ከበደ", "Dr Łucja", "Dr ª", "Dr º"]
    text = spark.createDataFrame([(" and ".join(people),)], "text string")
    row = surrogates.replace_personal_data(text, b"key").first()
    assert len({e.surrogate for e in row.entities}) == len(row.entities) == len(people) and "*" not in row.text
    assert len({e.entity for e in row.entities}) == len(people)
    again = surrogates.replace_personal_data(text.unionAll(text), b"key")
    assert surrogates.collisions(again).isEmpty() and again.distinct().count() == 1


def test_capitals_of_all_classes_stay_distinct():
    """Otherwise two names in capitals could get the same surrogate."""
    letters = [char for chars in surrogates.CLASSES for char in chars]
    capitals = [char.upper() for char in letters if len(char.upper()) == 1]
    assert len(set(letters)) == len(letters) and len(set(capitals)) == len(capitals)


def test_secret_scan_removes_false_positives(spark):
    """Keys and digests are random characters made up for the test."""
    pick = random.Random(4)

    def finding(i):
        value = "".join(pick.choice("0123456789abcdef") for _ in range(40))
        return (i, f"the api token = \"{value}\" here" if i % 2 else f"merged in commit {value} by them", i % 2)

    rows = spark.createDataFrame([finding(i) for i in range(400)], "doc_id long, text string, label int")
    train, test = rows.filter("doc_id < 200"), rows.filter("doc_id >= 200")
    labelled = secret_scan.candidates(train).join(train.select("doc_id", "label"), "doc_id")
    found = secret_scan.scan(test, labelled).collect()
    assert len(found) == 200
    assert sum(r.is_secret == bool(r.doc_id % 2) for r in found) >= 195
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "A" * 30 + " " + "b1" * 20)], "doc_id long, text string")
    assert [(r.doc_id, r.number, r.is_secret) for r in secret_scan.scan(odd, labelled.limit(0)).orderBy("number").collect()] == [(3, 0, True), (3, 1, True)]


def test_languages_of_held_out_texts(spark):
    """Texts without a declared language are told by their letters, unclear ones by their host."""
    pick = random.Random(6)
    words = {"en": "the thing with that nation other when".split(), "de": "der nicht schön über ung keit ein".split()}
    rows = [(i, " ".join(pick.choices(words[lang], k=30)), lang if i < 60 else None, f"h{lang}.example") for i, lang in enumerate(["en", "de"] * 50)]
    rows += [(200, "", None, "hde.example"), (201, None, None, None), (202, "42", "en", None), (203, "der über ung", "xx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    found = {r.doc_id: r for r in language.identify(docs, F.col("lang"), F.col("host")).collect()}
    assert all(found[i].language == ("en", "de")[i % 2] for i in range(100))
    assert (found[200].language, found[201].language, found[202].language) == ("de", None, "en")
    assert [found[i].accepted for i in (0, 200, 201)] == [True, True, False]
    assert language.keep_identified(docs, F.col("lang"), F.col("host")).columns == docs.columns
    assert language.identify(docs.limit(0), F.col("lang"), F.col("host")).count() == 0


def test_noise_and_languages_without_a_model_are_rejected(spark):
    """The texts are made up for the test; none of those judged is among those the model learns from."""
    pick = random.Random(8)
    words = {
        "en": "the thing with that nation other when they have been from this which would there their about people water".split(),
        "de": "der nicht schön über ung keit ein und die das ist auch werden haben zwischen menschen wasser jahre".split(),
    }
    rows = [(i, " ".join(pick.choices(words[lang], k=40)), lang, None) for i, lang in enumerate(["en", "de"] * 50)]
    clean = [(1000 + i, " ".join(pick.choices(words[lang], k=k)), None, None) for i, (lang, k) in enumerate([("en", 1), ("de", 3), ("en", 40), ("de", 4000)])]
    noise = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=400)), "会社の報告書を提出しました。" * 5, "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan " * 2]
    judged = [(2000 + i, text, lang, None) for i, (text, lang) in enumerate((text, lang) for text in noise for lang in (None, "en"))]
    docs = spark.createDataFrame(rows + clean + judged, "doc_id long, text string, lang string, host string")
    kept = {r.doc_id for r in language.keep_identified(docs, F.col("lang"), F.col("host")).collect()}
    assert kept == {row[0] for row in rows + clean}


def tag(i):
    """The i-th code of those set aside for private use."""
    return f"q{chr(97 + i // 26)}{chr(97 + i % 26)}"


def test_every_declared_language_has_a_model(spark):
    """More languages than one block holds, and tags with regions; the words are made up for the test."""
    pick = random.Random(9)
    rows = []
    for i in range(205):
        words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        rows += [(2 * i, " ".join(words), tag(i), None), (2 * i + 1, " ".join(words[::-1]), None, "h.example")]
    rows += [(1000 + i, "the thing with that nation", own, None) for i, own in enumerate(["en", "EN", "en-US", "en_GB", " en ", "und", "", "x7", "english", "<lang>"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string").repartition(4)
    found = {r.doc_id: r for r in language.identify(docs, F.col("lang"), F.col("host")).collect()}
    assert [found[i].language for i in range(410)] == [tag(i // 2) for i in range(410)]
    assert {found[i].language for i in range(1000, 1010)} == {"en"}
    whole = language.identify(docs, F.col("lang"), F.col("host"), block_languages=300).collect()
    assert all(abs(found[r.doc_id].probability - r.probability) < 1e-6 and found[r.doc_id].language == r.language for r in whole)


def test_short_secrets_are_candidates(spark):
    """The passwords and keys are made up for the test."""
    texts = {
        "password: hunter22!": ["hunter22!"], 'db_password = "s3 cr;t"': ["s3 cr;t"], "{'api_key': 'Ab12Cd34'}, 'x'": ["Ab12Cd34"], "API_KEY=k9x8w7v6, next": ["k9x8w7v6"],
        "Authorization: Bearer ab.cd.12": ["ab.cd.12"], 'the secret "xyzzy42" is': ["xyzzy42"], "a short word: hunter22": [], '"token" and "other"': [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(len(texts))}
    for row in secret_scan.candidates(docs).orderBy("doc_id", "number").collect():
        found[row.doc_id].append(row.candidate)
    assert list(found.values()) == list(texts.values())


def test_names_surnames_and_phone_forms():
    """The persons and numbers are made up for the test."""
    patterns = {kind: surrogates.re.compile(pattern) for kind, pattern in surrogates.PATTERNS.items()}

    def found(text):
        return [(kind, text[start:end]) for start, end, kind in surrogates.find(text, patterns)]

    assert found("Kevin Miller met Jennifer Brown. Miller's car, said Brown") == [("person", name) for name in ("Kevin Miller", "Jennifer Brown", "Miller", "Brown")]
    assert found("Елена Петрова, потом Петрова") == [("person", "Елена Петрова"), ("person", "Петрова")]
    for number in ("01 23 45 67 89", "+33 1 23 45 67 89", "01.23.45.67.89", "912 34 56 78", "+34 612 345 678", "0171/2345678", "+49 (0)30 1234567", "(017) 555-7713", "+1 (017) 555-7713"):
        assert found(f"call {number}, please") == [("phone", number)]
    assert found("on 2024-05-06, 09-05-2024 and 3.14") == []
    names = [name for group in surrogates.GIVEN_NAMES for name in group]
    assert len(names) == len(set(names))
