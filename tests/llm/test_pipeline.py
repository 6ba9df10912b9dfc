"""End-to-end tests checking that each corpus pipeline stage's output propagates to the next stage."""

import re
from collections import Counter, defaultdict
from itertools import chain

import pytest

import corpus_pipeline
from marketloom.llm.queries import read_table
from tests.llm.corpus import run_sql_definition, records, shingle_set


@pytest.fixture(scope="module")
def outputs(spark, large_dir) -> dict[str, list[dict]]:
    """Run the pipeline once and return each stage's output rows, plus the input documents and labels."""
    staged_dfs = []
    original_stage = corpus_pipeline.stage

    def stage_and_capture(df):
        staged_dfs.append(original_stage(df))
        return staged_dfs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "stage", stage_and_capture)
        corpus_pipeline.run(spark, large_dir)
    tables = {
        name: df
        for (name, _), df in zip(corpus_pipeline.STAGES, staged_dfs, strict=True)
    }
    tables |= {
        name: read_table(spark, large_dir, name) for name in ("documents", "labels")
    }
    return {name: records(df) for name, df in tables.items()}


def ids(rows) -> set[int]:
    return {row["doc_id"] for row in rows}


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(outputs):
    toxic_ids = ids(row for row in outputs["labels"] if row["toxic"])
    clean_ids = ids(outputs["labels"]) - toxic_ids
    assert len(toxic_ids - ids(outputs["toxicity"])) > 0.9 * len(toxic_ids)
    assert len(clean_ids & ids(outputs["toxicity"])) > 0.99 * len(clean_ids)


def test_near_dedup_drops_only_near_duplicates_and_leaves_none(outputs):
    shingle_sets = {
        row["doc_id"]: shingle_set(row["text"]) for row in outputs["toxicity"]
    }
    retained_ids = ids(outputs["near_dedup"])
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(chain.from_iterable(map(inverted_index.get, shingles)))
        duplicate_ids = {
            other_id
            for other_id, count in overlaps.items()
            if 9 * count >= 4 * (len(shingles) + len(shingle_sets[other_id]))
        }
        duplicate_ids.discard(doc_id)
        assert (
            not duplicate_ids & retained_ids
            if doc_id in retained_ids
            else duplicate_ids
        )


def test_decontamination_drops_exactly_the_contaminated_documents(outputs, large_dir):
    contaminated_ids = ids(run_sql_definition("contamination", large_dir).to_pylist())
    assert contaminated_ids & ids(outputs["near_dedup"])
    assert outputs["decontamination"] == [
        row for row in outputs["near_dedup"] if row["doc_id"] not in contaminated_ids
    ]


def test_secrets_are_redacted_and_remaining_documents_are_packed(outputs):
    assert (
        ids(outputs["packing"])
        == ids(outputs["secret_scan"])
        == ids(outputs["decontamination"])
    )
    assert list(outputs["secret_scan"][0]) == list(outputs["documents"][0])
    before, after = (
        [
            value
            for row in outputs[name]
            for value in re.findall(r'token = "(\S{6,}?)"', row["text"])
        ]
        for name in ("decontamination", "secret_scan")
    )
    assert len(set(before)) > 10
    assert after == ["[SECRET]"] * len(before)
