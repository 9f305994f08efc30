"""Every operator takes NULLs, empty and long texts, repeats, clashing columns and empty tables."""

from __future__ import annotations

import pytest

from topupflow.llm import (byte_bpe, decontamination, language_id, pseudo_likelihood, quality_rules, sharding,
                           simhash_dedup, suffix_dedup, toxicity, training_order)

PER_DOCUMENT = {
    "quality": lambda d, l, i: quality_rules.quality_verdicts(
        c := quality_rules.document_counts(d), quality_rules.train_on_labels(c, l)),
    "toxicity": lambda d, l, i: toxicity.toxicity_scores(d, toxicity.train_on_labels(d, l)),
    "shards": lambda d, l, i: sharding.shard_documents(d, 3),
    "likelihood": lambda d, l, i: pseudo_likelihood.score_documents(d),
    "language": lambda d, l, i: language_id.predict_languages(d, language_id.train_on_documents(d)),
    "tokens": lambda d, l, i: byte_bpe.encode_documents(d),
    "passages": lambda d, l, i: suffix_dedup.removal_report(d),
    "near duplicates": lambda d, l, i: simhash_dedup.near_duplicate_groups(d),
}
FILTERS = {
    "toxicity": lambda d, l, i: toxicity.drop_toxic(d, toxicity.train_on_labels(d, l)),
    "near duplicates": lambda d, l, i: simhash_dedup.drop_near_duplicates(d),
    "passages": lambda d, l, i: suffix_dedup.drop_repeated_passages(d),
    "benchmark": lambda d, l, i: decontamination.drop_contaminated(d, i),
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_every_row_gets_a_result(odd_documents, no_documents, labels, items, name):
    result = PER_DOCUMENT[name](odd_documents, labels, items)
    ids = sorted(str(r["doc_id"]) for r in result.collect())
    assert ids == sorted(str(r["doc_id"]) for r in odd_documents.collect())
    assert PER_DOCUMENT[name](no_documents, labels, items).collect() == []


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_the_columns(odd_documents, no_documents, labels, items, name):
    result = FILTERS[name](odd_documents, labels, items)
    assert result.columns == odd_documents.columns and result.dtypes == odd_documents.dtypes
    assert 0 < result.count() <= odd_documents.count()
    assert FILTERS[name](no_documents, labels, items).collect() == []


def test_sequences_and_leaks_of_odd_rows(odd_documents, no_documents, items):
    ordered = training_order.in_training_order(odd_documents, length=64).collect()
    assert [r["slot"] for r in sorted(ordered)] == list(range(len(ordered)))
    assert training_order.in_training_order(no_documents).collect() == []
    assert decontamination.leaked_items(odd_documents, items).collect() == []
    assert decontamination.leaked_items(odd_documents, items.limit(0)).collect() == []
