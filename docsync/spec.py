"""Where the parts of a study document live, as one immutable settings object.

Every operator takes a :class:`SnapshotSpec`, so the key path, the split section, the
volatile stamp and the unordered arrays are parameters rather than constants spread
through the code.  :data:`DEFAULT_SPEC` describes registry study documents.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SnapshotSpec:
    # JSON path of the primary key inside a document.
    key_path: str = "$.protocolSection.identificationModule.nctId"
    # Top-level member that forms the fast-changing (derived) component.
    section: str = "derivedSection"
    # Module inside the section that holds the export-wide stamp, and the stamp's member.
    misc_module: str = "miscInfoModule"
    version_member: str = "versionHolder"
    # Browse modules whose arrays are unordered sets, and array name -> element sort key.
    browse_modules: tuple[str, ...] = ("conditionBrowseModule", "interventionBrowseModule")
    array_keys: tuple[tuple[str, str], ...] = (
        ("meshes", "id"),
        ("ancestors", "id"),
        ("browseLeaves", "id"),
        ("browseBranches", "abbrev"),
    )
    # Bucket: first characters of the key when they match, else the fallback bucket.
    bucket_pattern: str = r"^(NCT[0-9]{4})"
    other_bucket: str = "other"
    # Column names of the stored tables and the change set.
    key_col: str = "nct_id"
    core_col: str = "core_study_record"
    derived_col: str = "derived_section_norm_json"
    version_col: str = "version_holder_json"
    # Provenance property names written to the run log.
    property_prefix: str = "registry"
    # Parquet row-group cap for snapshot files.
    row_group_rows: int = 100_000

    @property
    def version_path(self) -> str:
        return f"$.{self.section}.{self.misc_module}.{self.version_member}"

    @property
    def array_paths(self) -> list[tuple[str, str, str]]:
        """(module, array, sort key) for every unordered array, module-major order."""
        return [(m, a, k) for m in self.browse_modules for a, k in self.array_keys]

    @property
    def component_cols(self) -> tuple[str, str]:
        return (self.core_col, self.derived_col)

    def prop(self, name: str) -> str:
        return f"{self.property_prefix}.{name}"


DEFAULT_SPEC = SnapshotSpec()

# Short column names for the eight sorted arrays when pivoted, in array-path order.
PIVOT_NAMES: dict[str, str] = {
    "conditionBrowseModule.meshes": "cond_meshes",
    "conditionBrowseModule.ancestors": "cond_ancestors",
    "conditionBrowseModule.browseLeaves": "cond_browse_leaves",
    "conditionBrowseModule.browseBranches": "cond_browse_branches",
    "interventionBrowseModule.meshes": "int_meshes",
    "interventionBrowseModule.ancestors": "int_ancestors",
    "interventionBrowseModule.browseLeaves": "int_browse_leaves",
    "interventionBrowseModule.browseBranches": "int_browse_branches",
}
