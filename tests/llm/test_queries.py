"""Test the built-in corpus queries and the pipeline on the sample corpus and an empty corpus."""

import hashlib
import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardvigil.functions.columns import create_literal_df
from cardvigil.llm import queries, tables
from cardvigil.llm.tokens import TOKEN_ID_DTYPE, get_default_tokenizer_path
from cardvigil.primitives.execution import materialize
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, generate_prose, untouched
from tests.support.results import collect_rows

QUERIES = [
    queries.personal_data_spans,
    queries.quality_verdicts,
    queries.document_languages,
    queries.near_duplicates,
    queries.page_texts,
    queries.packed_pieces,
    queries.source_mix,
    queries.nearest_embeddings,
    queries.quality_scores,
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    schemas = dict(
        documents=tables.DOCUMENT_SCHEMA,
        labels=tables.LABEL_SCHEMA,
        pages=tables.PAGE_SCHEMA,
        embeddings=tables.EMBEDDING_SCHEMA,
    )
    for name, schema in schemas.items():
        pq.write_table(
            create_literal_df(spark, [], schema).toArrow(), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def runs(spark, sample_dir, empty_corpus):
    """Run the queries concurrently on the sample and empty corpora, and yield their futures."""
    with ThreadPoolExecutor(4) as pool:

        def submit_queries(query_fns, data_dir):
            return {
                query: pool.submit(
                    lambda query=query: collect_rows(query(spark, data_dir))
                )
                for query in query_fns
            }

        yield {
            "sample": submit_queries(QUERIES, sample_dir),
            "empty": submit_queries([corpus_pipeline.run, *QUERIES], empty_corpus),
        }


@pytest.fixture(scope="module")
def docs(sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row | {"quality": labels.get(row["doc_id"])} for row in rows}


@pytest.fixture
def per_document(runs, docs):
    def join_with_documents(query):
        rows = runs["sample"][query].result()
        assert sorted(row["doc_id"] for row in rows) == sorted(docs)
        return [docs[row["doc_id"]] | row for row in rows]

    return join_with_documents


def held_out(rows):
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    return [row for row in rows if row["held_out"]]


def assert_packed(chunks, docs):
    tokenizer = Tokenizer.from_file(str(get_default_tokenizer_path()))
    expected = Counter()
    sequence_lengths = Counter()
    for doc in docs:
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        for index, chunk in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected[
                doc["doc_id"], index, 4096 * index, len(chunk), zlib.crc32(chunk)
            ] += 1
    assert (
        Counter(
            map(itemgetter("doc_id", "piece", "start", "length", "ids_crc32"), chunks)
        )
        == expected
    )
    for row in sorted(chunks, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 4096 + 1
    )


def run_stages(spark, df, data_dir, stages=corpus_pipeline.STAGES):
    outputs = []
    for _, stage in stages:
        df = materialize(stage(spark, df, data_dir))
        outputs.append(collect_rows(df))
    return outputs


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(
    strained, empty_corpus, runs
):
    rows = [
        (1, None, None, None),
        (2, "", "en", None),
        (3, generate_prose(3, 30_000), None, "a"),
        (None, "no id", "en", "b"),
    ]
    rows += [(4, f"{generate_prose(4)} made.up@example.org", "en", "b")] * 3
    docs_df = make_documents_df(strained, rows)
    first_stage = corpus_pipeline.STAGES[:1]
    later_stages = corpus_pipeline.STAGES[1:]
    *doc_outputs, chunks = (
        output
        for stages in (first_stage, later_stages)
        for output in run_stages(strained, docs_df, empty_corpus, stages)
    )

    id_counts = [Counter(row["doc_id"] for row in output) for output in doc_outputs]
    assert id_counts[:3] == [
        Counter([3, 4, 4, 4, None]),
        *[Counter([1, 3, 4, None])] * 2,
    ]
    assert id_counts[3] == {3: 1, 4: 3, None: 3}
    assert {row["doc_id"]: row["text"] for row in doc_outputs[2]}.items() >= {
        1: None,
        4: f"{generate_prose(4)} [EMAIL]",
    }.items()
    assert all(untouched(row) for output in doc_outputs for row in output)
    assert_packed(chunks, doc_outputs[3])


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir, docs):
    outputs = run_stages(spark, tables.read_documents(spark, sample_dir), sample_dir)
    assert all(
        list(rows[0]) == ["doc_id", "text", "lang", "source", "n_chars"]
        for rows in outputs[:-1]
    )
    filtered, deduplicated, sanitised = (
        {row["doc_id"]: row["text"] for row in rows} for rows in outputs[:3]
    )

    labelled = [doc for doc in docs.values() if doc["quality"] is not None]
    assert (
        np.mean([(doc["doc_id"] in filtered) == doc["quality"] for doc in labelled])
        > 0.97
    )
    assert len(filtered) > len(deduplicated) and deduplicated.keys() == set(
        brute_force.find_duplicate_clusters(filtered).values()
    )
    changed_ids = {
        doc_id for doc_id, text in deduplicated.items() if sanitised[doc_id] != text
    }
    assert changed_ids and changed_ids == {
        doc_id
        for doc_id, text in deduplicated.items()
        if brute_force.detected_spans(text)
    }
    assert not any(map(brute_force.detected_spans, sanitised.values()))

    mixed, chunks = outputs[3:]
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert {0, 1, 2} <= {copy_counts[doc_id] for doc_id in sanitised} <= {0, 1, 2, 3}
    assert all(
        row["text"] == sanitised[row["doc_id"]] and row["n_chars"] == len(row["text"])
        for row in mixed
    )
    assert_packed(chunks, mixed)
    assert all(zlib.crc32(row["token_ids"]) == row["ids_crc32"] for row in chunks)


def test_personal_data_spans(per_document):
    rows = per_document(queries.personal_data_spans)
    for row in rows:
        spans = brute_force.detected_spans(row["text"])
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(formatted_spans.encode()).hexdigest()
        )
        assert re.fullmatch(
            rf"{formatted_spans}(,term:\d+:\d+){{{row['n_terms']}}}", row["spans"]
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in brute_force.PATTERNS
        )
    assert any(row["n_terms"] for row in rows)


def test_quality_verdicts(per_document):
    rows = per_document(queries.quality_verdicts)
    assert all(
        brute_force.compute_text_counts(row["text"]).items() <= row.items()
        for row in rows
    )
    eval_rows = [
        row for row in rows if row["quality"] is not None and not row["base_failed"]
    ]
    assert np.mean([row["kept"] for row in eval_rows if row["quality"]]) > 0.99
    assert np.mean([row["kept"] for row in eval_rows if not row["quality"]]) < 0.1


def test_document_languages(per_document):
    rows = held_out(per_document(queries.document_languages))
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) > 0.98


def test_near_duplicates(per_document):
    rows = per_document(queries.near_duplicates)
    expected = brute_force.find_duplicate_clusters(
        {row["doc_id"]: row["text"] for row in rows}
    )
    assert {row["doc_id"]: row["class_id"] for row in rows} == expected


def test_page_texts(runs, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"]] = {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
    assert {
        row["page_id"]: row for row in runs["sample"][queries.page_texts].result()
    } == expected


def test_packed_pieces(runs, docs):
    assert_packed(runs["sample"][queries.packed_pieces].result(), docs.values())


def test_source_mix(per_document):
    rows = per_document(queries.source_mix)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row["source"]] += len(brute_force.words(row["text"]))
        sampled_sizes[row["source"]] += row["taken"]
    targets = brute_force.compute_capped_targets(
        source_sizes,
        {source: 1 + i % 3 for i, source in enumerate(sorted(source_sizes))},
    )
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(
        targets, abs=max(row["size"] for row in rows) / 2 + 1
    )


def test_nearest_embeddings(runs, sample_dir):
    vectors = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    codes = {
        row["vec_id"]: np.packbits(np.array(row["embedding"]) > 0).tobytes()
        for row in vectors
    }
    rows = runs["sample"][queries.nearest_embeddings].result()
    actual = sorted(
        (row["query_id"], row["rank"], row["neighbour_id"], row["distance"])
        for row in rows
    )
    assert actual == brute_force.nearest(
        {vec_id: codes[vec_id] for vec_id in codes if vec_id % 20 == 0}, codes, 10
    )


def test_quality_scores(per_document):
    rows = [
        row
        for row in held_out(per_document(queries.quality_scores))
        if row["quality"] is not None
    ]
    assert np.mean([row["predicted"] == row["quality"] for row in rows]) > 0.95


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_no_rows(runs, query):
    assert runs["empty"][query].result() == []
