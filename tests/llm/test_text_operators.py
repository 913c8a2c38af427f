"""Operators on texts against brute-force versions, the tokenizers library and held-out labels.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import bpe_codec, decontaminate, jaccard_join, jobs, language_id, pseudonyms, quality, secret_scan, token_counts
from reelhouse.llm.jaccard_join import similar_documents
from reelhouse.llm.vocabulary import default_file, fragmenter, read_spec, token_bytes
from reelhouse.tables import read_table

VOCABULARY = default_file("byte_bpe_50k.json")
ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "tab\tand\n\nlines \n", "à la façade à  propos", "x" * 30_000, "汉字 和 かな  ", "it's <|endoftext|> now",
    "  no break   ", "🙂 emoji🙂🙂", "Ա՘ա new letters ౜", "12 345,67 --- ***", "\x1c odd \x85 spaces 　 ",
]
DOCUMENTS = "doc_id long, text string, lang string, n_tokens string, id string"


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Odd texts, one row twice, and columns named like those that the operators make."""
    rows = [(i, t, None, "x", "y") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], DOCUMENTS)


def test_codec_and_counts_agree_with_the_library(spark, odd_documents):
    library = Tokenizer.from_file(VOCABULARY)
    ids = bpe_codec.encode(F.col("text"), VOCABULARY)
    rows = odd_documents.select("text", ids.alias("ids"), token_counts.count_tokens(F.col("text"), VOCABULARY).alias("n"))
    rows = rows.select("*", bpe_codec.decode(F.col("ids"), VOCABULARY).alias("decoded")).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n, row.decoded) == (expected, len(expected), row.text or "")
        assert library.decode(expected, skip_special_tokens=False) == row.decoded


def test_texts_without_spaces_are_cut_and_encoded_alike(spark, scratch_dir):
    """Mixed scripts, rare characters and marks without spaces: ids, digests and counts equal the library's."""
    chance, library = random.Random(11), Tokenizer.from_file(VOCABULARY)
    alphabets = ["的一是不了人我在有他这中大来上国", "가나다라마바사", "かなカナ", "ꀀꙂꦁ꧑ꠀꠂ䷀", "a'sRE 1,", "\u3000\u2028 é", "🙂"]
    texts = ["".join(chance.choice(chance.choice(alphabets)) for _ in range(chance.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(map(chr, range(0x4E00, 0x9000))), "的" * 30_000, None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    counts = {r.doc_id: r.n_tokens for r in jobs.count_document_tokens(spark, scratch_dir).collect()}
    fragments = fragmenter(read_spec(VOCABULARY))
    assert len(fragments(texts[3000].encode())) > 1000
    for row in jobs.encode_documents(spark, scratch_dir).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == counts[row.doc_id] == len(ids)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def _distance_within(pattern: str, text: str) -> int:
    """The fewest edits between the pattern and any stretch of the text, row by row."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row, above = [i], row
        for j, c in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (p != c)))
    return min(row)


def test_bit_parallel_distance_equals_the_table_version():
    chance = random.Random(3)
    for _ in range(300):
        pattern = "".join(chance.choices("ab ", k=chance.randint(1, 12)))
        text = "".join(chance.choices("ab c", k=chance.randint(0, 25)))
        assert decontaminate.closest_end(pattern, text)[0] == _distance_within(pattern, text)


def test_leaks_are_found_with_edits_and_other_writing(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil strong tea at noon"
    edited = item.replace("quick", "quack").replace("seven", "sevn")
    texts = [f"before {item.upper()}! after", f"Before, {edited} after", "nothing to see", None, "", item[:40], f"{item} {item}"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(5, item), (5, item), (6, None), (7, "short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs.drop("item_id"), items, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.edits) for r in found) == [(0, 5, 1, 0), (1, 5, 1, 2), (6, 5, 0, 0), (6, 5, 17, 0)]
    assert decontaminate.find_leaks(docs.drop("item_id"), items.limit(0), "doc_id", "text").count() == 0


def test_leaks_are_found_at_the_very_start(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil strong tea at noon"
    texts = [item[1:], item[4:] + " after", item.replace("quick", "quck"), f"{item[2:]} {item[1:]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items, "doc_id", "text").collect()
    assert sorted((r.doc_id, r.first_word, r.edits) for r in found) == [(0, 0, 1), (1, 0, 4), (2, 0, 1), (3, 0, 2), (3, 17, 1)]


def test_edited_copies_of_short_items_are_found(spark):
    docs = spark.createDataFrame([(0, "so, which planet has the mst rings? saturn"), (1, "which planets have rings")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Which planet has the most rings?")], "item_id long, text string")
    assert [(r.doc_id, r.edits) for r in decontaminate.find_leaks(docs, items, "doc_id", "text").collect()] == [(0, 1)]


def test_short_items_match_whole_words_only(spark):
    docs = spark.createDataFrame([(0, "So: who wrote Hamlet? Who wrote Hamlet"), (1, "who wrote hamlets"), (2, "who wrot hamlet")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "Who wrote Hamlet?"), (6, "?!")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items, "doc_id", "text").collect()
    assert sorted(tuple(r) for r in found) == [(0, 5, 1, 3, 0), (0, 5, 4, 3, 0)]


def test_near_copies_equal_all_pairs(spark):
    chance = random.Random(5)
    base = [f"w{chance.randint(0, 400)}" for _ in range(80)]
    texts = [None, "", "one two", "ONE two", " \t", "a b c", "a b c"]
    for edits in [0, 0, 1, 1, 1, 2, 2, 3, 4, 5] * 6:
        words = list(base)
        for _ in range(edits):
            words[chance.randrange(len(words))] = f"new{chance.randint(0, 10**6)}"
        texts.append(" ".join(words))
    sets, parent = {}, list(range(len(texts)))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class", F.lit("z"))
    found = similar_documents(docs, "doc_id", "text", width=3, percent=90).collect()
    assert sorted(tuple(r) for r in found) == [(i, len(sets[i]), root(i)) for i in sets]
    assert similar_documents(docs.limit(0), "doc_id", "text").count() == 0


def test_large_families_of_near_copies_need_few_comparisons(spark, monkeypatch):
    chance = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(600):
        words = list(base)
        for place in chance.sample(range(150), 1 + i % 6):
            words[place] += f"x{i}"
        texts.append(" ".join(words))
    compared, verified = [], jaccard_join._verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(jaccard_join, "_verified", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_documents(docs, "doc_id", "text").collect()}
    assert all(found[i] == 0 for i in range(600) if i % 6 < 2)  # one or two edits
    assert sum(compared) <= 5 * len(texts)


def test_secrets_by_kind(spark):
    ranks = default_file("byte_bpe_50k.tiktoken")
    texts = ['Token = "abc123XYZ" and token: abc', "key AKIA" + "A1" * 8, "h " + "0a" * 12, "id " + "0a" * 16, "zQ9xK2vR7pL4mW8tB3nY6c", None, "ſecret=abcdefgh"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = [r.s for r in docs.select("i", secret_scan.find_secrets(F.col("text"), ranks).alias("s")).orderBy("i").collect()]
    kinds = [[(s.kind, s.start, s.end) for s in row] for row in found]
    assert kinds[0] == [("assign", 0, 18)]
    assert ("access", 4, 24) in kinds[1]
    assert ("hex", 2, 26) in kinds[2]
    assert kinds[3] == [("hex", 3, 35)]  # a digest is no random string
    assert kinds[4] == [("random", 0, 22)]
    assert kinds[5] == [] and kinds[6] == []


def test_random_strings_are_found_beside_readable_words():
    encoding = secret_scan._encoding(Path(default_file("byte_bpe_50k.tiktoken")).read_text())
    chance = random.Random(7)
    keys = ["".join(chance.choices(string.ascii_letters + string.digits, k=24)) for _ in range(200)]
    for before in ("", "payment_provider_access_key=", "/documentation/getting/started/download/", "customer-service-department-"):
        found = [secret_scan.secrets_in(f"see {before}{key}", encoding, 2.0) for key in keys]
        ends = 4 + len(before) + 24
        assert sum(any(kind == "random" and end == ends for kind, _, end in spans) for spans in found) >= 0.95 * len(keys)
    path = "see /documentation/getting-started/2024/download_instructions/version2/part-10"
    assert [f for f in secret_scan.secrets_in(path, encoding, 2.0) if f[0] == "random"] == []


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["+1 (643) 555-5742, 4111111111111111", "4111-1111-1111-1111 or 4111111111111112", "10.0.0.1 and 300.1.1.1", "a@b.example a@b.example", "1980-02-29 1980-02-30", None, "", "9" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    new = [r.t for r in docs.select("i", pseudonyms.pseudonymized(F.col("text"), "key").alias("t")).orderBy("i").collect()]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}, \d{16}", new[0]) and "555-5742" not in new[0]
    assert new[1].split(" ")[0].replace("-", "") == new[0][-16:] and new[1].endswith(" or 4111111111111112")
    assert not new[2].startswith("10.0.0.1 ") and new[2].endswith(" and 300.1.1.1")
    assert len(set(new[3].split(" "))) == 1 and "a@b.example" not in new[3]
    assert new[4].endswith(" 1980-02-30") and not new[4].startswith("1980-02-29")
    assert new[5:] == texts[5:]
    pairs = spark.range(60).select(pseudonyms.permuted(F.floor(F.col("id") / 6), F.col("id") % 6, 10, 6, "key", "test").alias("p"))
    assert pairs.distinct().count() == 60


def test_no_two_dates_share_a_pseudonym(spark):
    days = spark.range(pseudonyms.N_DAYS).select(F.date_add(F.lit(pseudonyms.FIRST_DAY).cast("date"), F.col("id").cast("int")).alias("day"))
    forms = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
    written = days.select("day", F.explode(F.array(*[F.struct(F.lit(f).alias("form"), F.date_format("day", f).alias("old")) for f in forms])).alias("w"))
    values = written.select("day", "w.*").where("form != 'dd/MM/yyyy' or day(day) > 12").repartition(8)
    new = values.withColumn("new", pseudonyms.pseudonymized(F.col("old"), "key")).withColumn("new_day", F.expr("to_date(new, form)"))
    seen = new.agg(F.count("*"), F.countDistinct("old"), F.countDistinct("new"), F.countDistinct("day", "new_day"), F.count("new_day")).first()
    assert seen[0] == seen[1] == seen[2] == seen[4] and seen[3] == pseudonyms.N_DAYS  # a date is replaced alike in every notation


def test_american_numbers_stay_valid(spark):
    numbers = spark.range(3000).select(F.format_string("(%03d) %03d-%04d", 200 + F.col("id") % 800, 200 + F.col("id") * 7 % 800, F.col("id")).alias("old"))
    new = [r.new for r in numbers.select(pseudonyms.pseudonymized(F.col("old"), "key").alias("new")).collect()]
    assert len(set(new)) == 3000 and all(re.fullmatch(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", n) for n in new)


def test_cards_in_three_groups_and_bank_accounts(spark):
    # Published example numbers, none of a real account.
    valid = ["3782 822463 10005", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]
    others = ["3782 822463 10006", "DE88 3704 0044 0532 0130 00", "XDE89370400440532013000"]
    docs = spark.createDataFrame(list(enumerate(f"pay {n} now" for n in valid + others)), "i int, text string")
    new = [r.t[4:-4] for r in docs.select("i", pseudonyms.pseudonymized(F.col("text"), "key").alias("t")).orderBy("i").collect()]
    assert new[len(valid) :] == others
    for before, after in zip(valid, new):
        assert after != before and re.sub(r"\d", "0", after) == re.sub(r"\d", "0", before)
    for account in (n.replace(" ", "") for n in new[1 : len(valid)]):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_phone_numbers_of_several_countries(spark):
    numbers = [
        "+49 30 1234567", "+33 1 23 45 67 89", "+34 612 345 678", "+44 20 7946 0958", "+15551234567", "+44 (0)20 7946 0958", "+351 21 123 4567",
        "+91 98765 43210", "030 1234567", "(030) 12345-67", "0171/1234567", "020 7946 0958", "07700 900123", "01 23 45 67 89", "01.23.45.67.89",
        "612 345 678", "612 34 56 78", "91 123 45 67", "(643) 555-5742",
    ]
    others = ["+1 000 000", "+0100", "0306406152", "12 345 678", "2024 2025", "1.234.567", "+1234567890123456"]
    docs = spark.createDataFrame(list(enumerate(f"call {n}, 2024" for n in numbers + others)), "i int, text string")
    new = [r.t[5:-6] for r in docs.select("i", pseudonyms.pseudonymized(F.col("text"), "key").alias("t")).orderBy("i").collect()]
    for before, after in zip(numbers, new):
        assert after != before and re.sub(r"\d", "0", after) == re.sub(r"\d", "0", before)
        assert after.startswith(before.split(" ")[0] if re.match(r"\+\d+ ", before) else before[0] if before[0] in "+0(" else "")
    assert new[len(numbers) :] == others
    digits = {n: re.sub(r"\D", "", a) for n, a in zip(numbers, new)}
    assert digits["+44 20 7946 0958"][2:] == digits["020 7946 0958"][1:] == digits["+44 (0)20 7946 0958"][3:]


def test_language_and_quality_on_held_out_documents(spark, sf001):
    documents = {r.doc_id: r for r in read_table(spark, sf001, "documents").collect()}
    found = jobs.identify_languages(spark, sf001).collect()
    held_out = [r for r in found if r.held_out and documents[r.doc_id].lang and documents[r.doc_id].text]
    assert len(found) == len(documents)
    assert sum(r.lang_pred == documents[r.doc_id].lang for r in held_out) >= 0.97 * len(held_out)
    labels = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    scored = [r for r in jobs.score_quality(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in scored) >= 0.95 * len(scored)


def test_language_scores_equal_plain_counts(spark):
    rows = [(1, "the cat the dog", "en"), (2, "der Hund und der", "de"), (3, "le chat", "fr"), (4, "", "fr"), (5, "the", None), (6, None, "en")]
    model = language_id.fit(spark.createDataFrame(rows, "id int, text string, lang string"), "id", "text", "lang")
    assert model.languages == ["de", "en", "fr"]
    words = [(lang, word) for _, text, lang in rows if text and lang for word in text.lower().split()]

    def frequencies(kind, pieces):
        """Log frequencies per language, or None if no language has any of the pieces."""
        held = [(lang, p) for lang, w in words for p in ([w] if not kind else [f" {w} "[i : i + kind] for i in range(len(w) + 3 - kind)])]
        known = [p for p in pieces if any(p == q for _, q in held)]
        half = len({q for _, q in held}) / 2
        return known and [
            sum(math.log((held.count((lang, p)) + 0.5) / (sum(of == lang for of, _ in held) + half)) for p in known) / len(known)
            for lang in model.languages
        ]

    text = {"the": 2, "hund": 1, "cats": 3, "undo": 1, "xyz": 1, "\u6587": 1}
    total = np.zeros(3)
    for word, times in text.items():
        tries = [(0, [word]), *((n, [f" {word} "[i : i + n] for i in range(len(word) + 3 - n)]) for n in range(5, 0, -1))]
        expected = next(found for found in (frequencies(*t) for t in tries) if found)
        assert model.scores({word: 1}) == pytest.approx(expected, abs=1e-5)
        total += times * np.array(expected)
    assert model.scores(text) == pytest.approx(total, abs=1e-4)


def test_text_without_spaces_has_several_passages():
    assert len(quality.passages("\u6587\u5b57" * 1500)) == 3
    assert len(quality.passages("")) == len(quality.passages("word " * 100)) == 1


def test_models_without_training_rows_and_odd_texts(spark, odd_documents):
    model = language_id.fit(odd_documents, "doc_id", "text", "lang")
    assert {r.language for r in odd_documents.select(language_id.identified(F.col("text"), model)["language"].alias("language")).collect()} == {"und"}
    unlabelled = quality.fit(odd_documents.withColumn("label", F.lit(None).cast("int")), "doc_id", "text", "label")
    assert {r.s for r in odd_documents.select(quality.quality_score(F.col("text"), unlabelled).alias("s")).collect()} == {0.5}


def test_digest_is_of_little_endian_ids(spark):
    row = spark.createDataFrame([([1, 50256],)], "ids array<int>").select(bpe_codec.ids_digest(F.col("ids")).alias("d")).first()
    assert row.d == hashlib.sha256(bytes([1, 0, 0, 0, 0x50, 0xC4, 0, 0])).hexdigest()


def test_decoding_lists_that_no_text_gives(spark):
    table = token_bytes(read_spec(VOCABULARY))
    lists = [None, [], [447], [50256, 15496], [995]]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)], "i int, ids array<int>").coalesce(1)
    found = [r.t for r in rows.select("i", bpe_codec.decode(F.col("ids"), VOCABULARY).alias("t")).orderBy("i").collect()]
    assert found == [None if ids is None else b"".join(table[i] for i in ids).decode("utf-8", "replace") for ids in lists]
