"""CLI for the corpus operators. Each command reads Parquet tables and writes to a new directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtally.llm import (
    chat,
    licenses,
    quality_classifier,
    sentence_pieces,
    token_counts,
)
from viewtally.llm.decontamination import LeakSearchConfig, drop_contaminated
from viewtally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from viewtally.llm.quality_rules import RiskControl, drop_rule_failures
from viewtally.llm.sharding import write_shards
from viewtally.llm.token_files import write_token_files
from viewtally.session import build_session


class Commands:
    """Every public method is a subcommand. DataFrame parameters are passed as Parquet paths."""

    def __init__(self, output: str):
        self._output = output

    def filter_rules(
        self,
        docs: DataFrame,
        labels: DataFrame,
        stratum: str = RiskControl.stratum,
        max_false_rejection: float = RiskControl.max_false_rejection,
    ) -> DataFrame:
        """Keep the documents that pass quality rules calibrated on their labels."""
        return drop_rule_failures(
            docs,
            labels,
            RiskControl(stratum=stratum, max_false_rejection=max_false_rejection),
        )

    def fit_quality(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Learn a quality classifier and store it for filter-quality."""
        return quality_classifier.model_to_table(
            docs.sparkSession, quality_classifier.fit_quality_model(docs, labels)
        )

    def filter_quality(
        self,
        docs: DataFrame,
        model: DataFrame,
        threshold: float = quality_classifier.KEEP_THRESHOLD,
    ) -> DataFrame:
        """Drop low-quality documents using a saved classifier."""
        return quality_classifier.drop_low_quality(
            docs, quality_classifier.model_from_table(model), threshold
        )

    def deduplicate(
        self,
        docs: DataFrame,
        threshold: float = SimilarityConfig.threshold,
        shingle_words: int = SimilarityConfig.shingle_words,
    ) -> DataFrame:
        """Keep one document from each cluster of near duplicates."""
        return drop_near_duplicates(docs, SimilarityConfig(threshold, shingle_words))

    def decontaminate(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        threshold: float = LeakSearchConfig.threshold,
    ) -> DataFrame:
        """Drop documents that contain a benchmark item."""
        return drop_contaminated(docs, benchmark, LeakSearchConfig(threshold=threshold))

    def scan_licenses(self, docs: DataFrame) -> DataFrame:
        """List the licenses detected in each document by name or license notice."""
        return licenses.scan_licenses(docs)

    def format_chats(self, turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
        """Format chat turns (typed parts or plain text) as training text with a loss mask."""
        if "parts" not in turns.columns:
            turns = turns.withColumn("parts", chat.text_parts(col("text")))
        return chat.format_chats(turns, loss_role=loss_role)

    def encode_pieces(self, docs: DataFrame, model_file: str) -> DataFrame:
        """Encode the documents with a SentencePiece model."""
        return sentence_pieces.encode_pieces(docs, model_file)

    def decode_pieces(self, encoded: DataFrame, model_file: str) -> DataFrame:
        """Decode SentencePiece ids back into text."""
        return sentence_pieces.decode_pieces(encoded, model_file)

    def count_tokens(self, docs: DataFrame, vocabulary_file: str) -> DataFrame:
        """Count the WordPiece tokens in each document."""
        return token_counts.count_tokens(
            docs, token_counts.read_word_pieces(vocabulary_file)
        )

    def write_tokens(self, docs: DataFrame, tokenizer_file: str, end_id: int) -> None:
        """Write the documents as Huffman-coded token files."""
        write_token_files(docs, self._output, tokenizer_file, end_id)

    def shard(self, docs: DataFrame, n_shards: int, seed: int = 0) -> None:
        """Shuffle the documents into shards of equal row counts."""
        write_shards(docs, self._output, n_shards, seed)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per public method of :class:`Commands`."""
    parser = argparse.ArgumentParser(
        "viewtally.llm", description="Prepare text for language models."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        command = subcommands.add_parser(name.replace("_", "-"), help=method.__doc__)
        command.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            if parameter.annotation is DataFrame:
                command.add_argument(parameter.name, help="Parquet file or folder")
            elif parameter.default is parameter.empty:
                command.add_argument(parameter.name, type=parameter.annotation)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag, type=parameter.annotation, default=parameter.default
                )
        command.add_argument("output", help="new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = vars(build_parser().parse_args(argv))
    method = arguments.pop("method")
    output = arguments.pop("output")
    spark = build_session()
    param_types = inspect.get_annotations(method)
    tables = {
        name: spark.read.parquet(path)
        for name, path in arguments.items()
        if param_types[name] is DataFrame
    }
    result = method(Commands(output), **(arguments | tables))
    if result is not None:
        result.write.parquet(output)
