"""Trains the CRF and combines it with the regex rules to detect PII in documents."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length, xxhash64

from fitloom.llm.pii.crf import SkipChainField
from fitloom.llm.pii.examples import Example, make_examples
from fitloom.llm.pii.graph import OUTSIDE_LABEL, TokenGraphBuilder
from fitloom.llm.pii.rules import Span, find_by_rules, sort_spans
from fitloom.llm.rows import doc_id, deterministic_uniform, valid_utf8_text
from fitloom.llm.tasks import broadcast_to_workers, make_batched_text_udf
from fitloom.operators.blocks import repartition_across_cores

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_rule": pa.bool_(),
        }
    )
)
SPANS_SQL_TYPE = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
EXAMPLES_PER_STEP = 10
OVERSAMPLING = 5
# Small enough for a batch's belief propagation messages to fit in the CPU cache.
TEXT_BATCH_BYTES = 64 << 10


@dataclass(frozen=True, eq=False)
class Detector:
    """Detects PII with rules and a CRF. A CRF span is kept if any token's probability reaches `min_confidence`."""

    field: SkipChainField
    min_confidence: float = 0.9

    @classmethod
    def fit(
        cls, examples: Iterable[Example], epochs: int = 5, seed: int = 0
    ) -> "Detector":
        """Train a detector on annotated texts."""
        builder = TokenGraphBuilder()
        graphs = []
        labels = []
        for batch in batched(examples, EXAMPLES_PER_STEP):
            texts, spans = zip(*batch)
            graphs.append(builder.build(texts, list(map(find_by_rules, texts))))
            labels.append(graphs[-1].labels_of(spans))
        return cls(SkipChainField.fit(graphs, labels, epochs, seed))

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        sample_size: int = 2000,
        max_bytes: int = 1500,
        seed: int = 0,
    ) -> "Detector":
        """Train on `make_examples` output built from up to `sample_size` unlabelled texts of at most `max_bytes`."""
        # Downsample first; otherwise every task would send a full `sample_size` rows to the final limit.
        candidates = docs.filter(
            deterministic_uniform() * docs.count() <= OVERSAMPLING * sample_size
        ).select(valid_utf8_text())
        short_texts = candidates.filter(
            octet_length("text").between(1, max_bytes)
        ).distinct()
        sample = short_texts.orderBy(xxhash64("text")).limit(sample_size).collect()
        return cls.fit(
            make_examples([row.text for row in sample], sample_size, seed), seed=seed
        )

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's sorted spans: all rule matches, plus CRF predictions outside those matches."""
        rule_spans = list(map(find_by_rules, texts))
        graph = self._builder.build(texts, rule_spans)
        marginals = self.field.infer(graph).marginals
        labels = np.where(
            graph.rule_labels == OUTSIDE_LABEL, marginals.argmax(axis=0), OUTSIDE_LABEL
        )
        crf_spans = graph.spans_of(
            labels, is_sure=marginals.max(axis=0) >= self.min_confidence
        )
        return [
            sort_spans(
                [
                    *matched,
                    *(
                        span
                        for span in predicted
                        if any(map(str.isalnum, text[span.start : span.end]))
                    ),
                ]
            )
            for text, matched, predicted in zip(texts, rule_spans, crf_spans)
        ]

    def detect(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans`, an array of `Span` structs, for each input row.

        No shuffle is needed. Each document is a single graph regardless of length, so skip edges cover all of it. Null
        and empty texts have no spans. Null ids, duplicate ids and duplicate rows are kept. Empty input returns no rows.
        """
        return repartition_across_cores(docs.select(doc_id(), "text")).select(
            "doc_id", self._spans(docs.sparkSession).alias("spans")
        )

    def _spans(self, spark: SparkSession) -> Column:
        get_detector = broadcast_to_workers(
            spark, Detector(self.field, self.min_confidence)
        )

        def detect_batch(texts: list[str]) -> pa.Array:
            return pa.array(get_detector().find(texts), SPANS_TYPE)

        return make_batched_text_udf(detect_batch, SPANS_SQL_TYPE, TEXT_BATCH_BYTES)(
            valid_utf8_text()
        )

    @cached_property
    def _builder(self) -> TokenGraphBuilder:
        return TokenGraphBuilder()
