"""Build a prefix trie from sections, so that no row or task has to hold a whole conversation.

Each conversation is split into *sections* with a fixed number of turns. First sections form the top of the trie.
Each later section is prefixed with a *stem*: a synthetic turn with no words that identifies all preceding turns by
their digest. In the trie of these later sections, a stem's descendants are exactly the nodes that extend that prefix.

Subtree totals are then propagated to the end of each section. A stem's totals are assigned to its member with the
smallest id, so one running sum per conversation computes all of them, regardless of trie depth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_place, with_running_totals
from tillroll.operators.skew import skew_join
from tillroll.scratch import materialize

DIGEST_BYTES = 16
# Totals for the subtree below the end of a path. They are summed across identical paths.
SUBTREE_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")

# Builds trie nodes from paths with their `conv_id`, `words` and `SUBTREE_TOTAL_COLUMNS`.
BuildNodes = Callable[[DataFrame], DataFrame]


def merge_sections(
    sections: DataFrame, turns_per_section: int, build_nodes: BuildNodes
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of the full trie and the terminal `path` of each `conv_id`.

    `sections` has a `path` and its `words` per `conv_id` and zero-based `section`, and must be cheap to rescan.
    """
    sections = sections.withColumns(
        {name: F.lit(0).cast("long") for name in SUBTREE_TOTAL_COLUMNS}
    )
    first_sections = sections.where("section = 0")
    later_sections = sections.where("section > 0")
    if later_sections.isEmpty():
        return build_nodes(first_sections), first_sections.select("conv_id", "path")

    later_sections = later_sections.unionByName(
        _empty_trailing_sections(sections, turns_per_section)
    )
    multi_section_ids = materialize(
        later_sections.where("section = 1").select("conv_id")
    )
    single_section = first_sections.join(multi_section_ids, "conv_id", "left_anti")
    multi_section = materialize(
        _with_prefixes(
            first_sections.join(multi_section_ids, "conv_id", "left_semi").unionByName(
                later_sections
            )
        )
    )
    stems = materialize(build_nodes(_continuations(multi_section)).where("depth = 1"))
    multi_section = materialize(_with_subtree_totals(multi_section, stems))

    top_nodes = build_nodes(
        single_section.unionByName(
            multi_section.where("section = 0").select(single_section.columns)
        )
    )
    deeper_nodes = _rebase_nodes(
        build_nodes(_continuations(multi_section)).where("depth > 1"),
        multi_section,
        turns_per_section,
    )
    terminal_paths = single_section.select("conv_id", "path").union(
        multi_section.where("is_last").select("conv_id", "path")
    )
    return top_nodes.unionByName(deeper_nodes), terminal_paths


def _empty_trailing_sections(sections: DataFrame, turns_per_section: int) -> DataFrame:
    """Return an empty section after each full final one, so a stem has every member of the node it represents."""
    empty_section = {
        "section": F.col("section") + 1,
        "path": F.lit(b""),
        "words": F.array().cast("array<int>"),
    }
    candidates = sections.where(F.size("words") == turns_per_section).withColumns(
        empty_section
    )
    return materialize(
        candidates.join(
            sections.where("section > 0"), ["conv_id", "section"], "left_anti"
        )
    )


def _with_prefixes(sections: DataFrame) -> DataFrame:
    """Prepend a stem to each later section and add `place`, a row number ordered by `conv_id` and `section`."""
    digest = F.sha2(F.concat_ws(":", "section", F.sha2("path", 256)), 256)
    digest_parts = {
        f"part_{i}": F.conv(digest.substr(1 + 8 * i, 8), 16, 10).cast("long")
        for i in range(4)
    }
    running_totals = with_running_totals(
        sections, ["section"], ["conv_id"], turns=F.size("words"), **digest_parts
    )
    prefix_key = F.concat_ws(
        ",", *[F.col(name) - part for name, part in digest_parts.items()]
    )
    stem = F.unhex(F.sha2(prefix_key, 256)).substr(1, DIGEST_BYTES)
    is_first = F.col("section") == 0
    prefixed = running_totals.select(
        "conv_id",
        "section",
        F.when(is_first, F.col("path")).otherwise(F.concat(stem, "path")).alias("path"),
        F.when(is_first, F.col("words"))
        .otherwise(F.array_prepend("words", 0))
        .alias("words"),
        ((F.size("words") > 0) & (F.col("turns") == F.col("turns_overall"))).alias(
            "is_last"
        ),
        *SUBTREE_TOTAL_COLUMNS,
    )
    return with_place(materialize(prefixed), ["conv_id", "section"])


def _continuations(sections: DataFrame) -> DataFrame:
    """Return the later sections as standalone conversations, using `place` as their `conv_id`."""
    return sections.where("section > 0").withColumn("conv_id", F.col("place"))


def _with_subtree_totals(sections: DataFrame, stems: DataFrame) -> DataFrame:
    """Add subtree totals to each section. A stem's leaves replace the single leaf that ends the previous section."""
    place = F.col("conv_id").alias("place")
    stem_totals = stems.select(
        place,
        (F.col("n_leaves") - 1).alias("own_leaves"),
        F.col("saved_tokens").alias("own_saved"),
    )
    child_counts = stems.select((F.col("conv_id") - 1).alias("place"), "n_children")
    sections = (
        sections.drop(*SUBTREE_TOTAL_COLUMNS)
        .join(stem_totals, "place", "left")
        .join(child_counts, "place", "left")
        .fillna(0)
    )
    measures = {"leaves": F.col("own_leaves"), "saved": F.col("own_saved")}
    running_totals = with_running_totals(sections, ["section"], ["conv_id"], **measures)
    n_leaves = (
        F.col("leaves_overall")
        - F.col("leaves")
        + (F.col("n_children") > 0).cast("long")
    )
    return running_totals.withColumns(
        {"n_leaves": n_leaves, "saved_tokens": F.col("saved_overall") - F.col("saved")}
    )


def _rebase_nodes(
    nodes: DataFrame, sections: DataFrame, turns_per_section: int
) -> DataFrame:
    """Restore the original conversation ids and absolute depths of the nodes below stems."""
    nodes = materialize(
        nodes.withColumnsRenamed({"conv_id": "place", "parent_conv_id": "parent_place"})
    )
    parents = sections.select("place", "conv_id").toDF("parent_place", "parent_conv_id")
    nodes_with_ids = skew_join(nodes, parents, "parent_place").join(
        sections.select("place", "conv_id", "section"), "place"
    )
    depth = F.col("section") * turns_per_section + F.col("depth") - 1
    return nodes_with_ids.withColumn("depth", depth).drop(
        "place", "parent_place", "section"
    )
