"""Check that executor code is pickled by value, since executors may not have the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from wattlake.llm import (
    bpe,
    embedding_dedup,
    jaccard,
    language_model,
    pii,
    quality,
    search,
    toxicity,
)

EXECUTOR_CALLABLES = [
    bpe.splice,
    embedding_dedup._angles_to_centre,
    embedding_dedup._filter_by_sketch,
    embedding_dedup._verify_pairs,
    jaccard._band_hashes,
    jaccard._verify,
    language_model._count_words,
    language_model._train_partition,
    pii.Tagger,
    quality.QualityClassifier,
    search.VoronoiPlan,
    search._search_tile_top_k,
    toxicity.ClassifierChain,
    toxicity._build_bag_of_words,
]


def test_executor_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['wattlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(EXECUTOR_CALLABLES),
        check=True,
    )
