from shelfscope.llm import secret_scan


def test_copies_of_a_candidate_fill_one_place_of_the_sample(spark):
    # Invented credentials and harmless look-alikes; one of each label stands in many copies.
    rows = [(i, "s", 0, f"Zx9{n:02}Kq7Lm4Tr8Vb2", 'token = "', '"', True) for i, n in enumerate([0] * 50 + list(range(1, 6)))]
    rows += [(100 + i, "s", 0, f"plainlongharmless{'abcdef'[n]}", "see ", " there", False) for i, n in enumerate([0] * 50 + list(range(1, 6)))]
    found = spark.createDataFrame(rows, secret_scan.FINDINGS + ", label boolean")
    sample = secret_scan.training_sample(found, 6).collect()
    assert len(sample) == 12 == len({(r.label, r.candidate) for r in sample})
