"""What is typical of a language isn't moved by odd texts."""

import random

import pytest

from cargoflow.llm.quality import quality_rules

WORDS = "the cat of a house and to go in that is for it was on are as with mice by now".split()


@pytest.mark.parametrize("spread", [True, False])
def test_long_texts_of_digits_dont_reject_prose(spark, spread):
    draw = random.Random(5)
    prose = [(i, " ".join(draw.choice(WORDS) for _ in range(300)), "en", f"s{i % 4}") for i in range(40)]
    # Made up for the test: a few very long texts of numbers in all sources, or many from one source.
    junk = [(100 + i, " ".join(str(draw.random())[2:] for _ in range(3000 if spread else 300)), "en", f"s{i % 4}" if spread else "hot") for i in range(8 if spread else 60)]
    rows = quality_rules(spark.createDataFrame(prose + junk, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if r.kept} == {i for i, *_ in prose}
