"""Quality rules, line templates, secrets, page text and tokenizers against plain versions on small tables."""

import collections
import os
import random
import re

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargoflow.llm import byte_bpe, line_templates, main_text, packing, quality, secrets

SCHEMA = "doc_id long, text string, lang string, source string, language string, N_WORDS int"
WORDS = "the cat of a house and to go in that is for it was on are as with mice by now".split()


def prose(n, seed=0):
    return " ".join(WORDS[(i * i + seed * 7 + i * seed) % len(WORDS)] + ("." if i % 9 == 8 else "") for i in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 5 else None, "s", "x", 1) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "word", "a b c d e f g h " * 3, "x" * 50_000, "ünï çödé 日本語 🎉 \x00 don't", "one\n\none\ntwo\none", "#$%& " * 40]


def test_text_statistics_equal_plain_count(spark):
    texts = ODD + [prose(n, n) for n in (19, 20, 150, 400)]
    for row in quality.quality_rules(docs(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_odd_characters_fail_and_prose_stays(spark):
    draw = random.Random(4)
    made = [" ".join(draw.choice(WORDS) for _ in range(300)) for _ in range(40)]
    made[1] = made[1].replace(" ", "%%% ")
    rows = quality.quality_rules(docs(spark, made)).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if not r.kept} == {1}


def test_templates_go_from_all_but_the_first(spark):
    notice = "Copy number {} belongs to the reading room of {} town and stays there"
    towns = ["Ash", "Elm", "Oak", "Fir", "Yew"]
    texts = [f"own line {'abcde'[i]} of text\n{notice.format(i, town)}\nOk" for i, town in enumerate(towns)] + [None, "", "a\n" * 3000]
    out = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs(spark, texts)).collect()}
    assert out[0].text == texts[0] and out[5].text is None and out[6].text == "" and out[7].text == texts[7]
    for i in range(1, 5):
        assert notice.format(i, towns[i]) not in out[i].text and out[i].text.endswith("Ok") and out[i].n_dropped_lines >= 1
    few = line_templates.drop_recurring_lines(docs(spark, texts[:3]))
    assert [r.text for r in few.orderBy("doc_id").collect()] == texts[:3]


def test_secrets_are_masked_and_numbers_stay(spark):
    forest = secrets.train_forest(secrets.made_up_findings(spark, 4000))
    # Held-out rows of the invented findings.
    later = secrets.made_up_findings(spark, 8000).exceptAll(secrets.made_up_findings(spark, 4000))
    judged = forest.transform(secrets.with_features(later))
    assert judged.where("prediction = is_secret").count() > 0.98 * judged.count()
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    texts = [f'set token = "{key}" and {key} again', "card 4845168114407329 was lost", f"see commit {key}", None, "", "no digits"]
    out = {r.doc_id: r for r in secrets.mask_secrets(docs(spark, texts), forest).collect()}
    assert out[0].text == 'set token = "[secret]" and [secret] again' and out[0].n_secrets == 1
    assert [out[i].text for i in range(1, 6)] == texts[1:] and out[1].n_candidates == 1


def test_secrets_of_every_form_are_masked_in_whole_texts(spark):
    forest = secrets.train_forest(secrets.made_up_findings(spark))
    # The invented findings again, each as a line of a text; numbers beyond the ones trained on.
    made = secrets.made_up_findings(spark, 40_000).exceptAll(secrets.made_up_findings(spark)).where("path not like 'tests%'")
    rows = made.where("is_secret = 1").groupBy("before").agg(F.collect_set(F.struct("value", "after")).alias("all")).collect()
    assert len(rows) == 12
    found = [(r.before, f.value, f"first line\n{r.before}{f.value}{f.after}\nlast line") for r in rows for f in r["all"][:25]]
    # Made up for the test.
    found += [("", v, t.format(v)) for v, t in [
        ("hunter2", "DB_PASSWORD={}\nDB_HOST=localhost"), ("k7Gq2LmX9", "see https://host.example/cb?token={}&page=2"),
        ("wJa7rXUtnFEMIbK7MDENGbPxRfiCYzEXAqLEKEY9", "export AWS2_SECRET_ACCESS_KEY={}"), ("Tr0ub4dor&3;x", 'password = "{}"'),
    ]]
    out = {r.doc_id: r.text for r in secrets.mask_secrets(docs(spark, [t for *_, t in found]), forest).collect()}
    missed = [f for i, f in enumerate(found) if out[i] != f[2].replace(f[1], "[secret]")]
    assert len([f for f in missed if f[0]]) <= 0.02 * len(found) and not [f for f in missed if not f[0]], missed
    plain = ["the password: required for all", "password = request.form", "Token: a word or sign", "BUILD=20240113\nORDER_NUMBER=4845168114407329", "the secret: nothing was there"]
    assert [r.text for r in secrets.mask_secrets(docs(spark, plain), forest).orderBy("doc_id").collect()] == plain


def test_main_text_without_surroundings(spark):
    page = "<html><head><title>T</title></head><body><nav><a>Home page</a></nav><article><h1>Head &amp; <b>line</b></h1><p>First  text\nhere.</p><p>Second one.</p></article><div class='comments'><p>I disagree</p></div><footer>Imprint of all</footer></body></html>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, page)], "page_id long, html string")
    text = main_text.main_text_column(F.col("html"), main_text.learn_weights(pages))
    found = {r.page_id: r.text for r in pages.select("page_id", text.alias("text")).collect()}
    assert found == {1: "Head & line\nFirst text here.\nSecond one.", 2: "", 3: "", 4: "Head & line\nFirst text here.\nSecond one."}


def test_byte_bpe_equals_tiktoken(spark):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = byte_bpe.sentencepiece_model(tokens)
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ids = docs(spark, ODD).select("doc_id", byte_bpe.encode_column(F.col("text"), model).alias("ids"))
    for row in ids.select("*", byte_bpe.decode_column(F.col("ids"), model).alias("back")).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(ODD[row.doc_id] or "")
        assert bytes(row.back) == (ODD[row.doc_id] or "").encode()


def test_pieces_hold_every_token_once_and_fit(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        rules = f.read()
    texts = ODD[:5] + ODD[6:] + [prose(n, n) for n in (300, 5000, 9000)] + ["ΟΔΟΣ <|endoftext|> x"]
    packed = packing.pack(packing.token_pieces(docs(spark, texts), rules, 2)).collect()
    whole, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        whole[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_str(rules)
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(whole[i])), []) == plain.encode(text or "", add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096


def test_empty_tables(spark):
    none = docs(spark, [])
    forest = secrets.train_forest(secrets.made_up_findings(spark, 400))
    assert quality.quality_rules(none).count() == line_templates.drop_recurring_lines(none).count() == secrets.mask_secrets(none, forest).count() == 0
