"""Default license texts and notices for license scanning."""

from itertools import product
from pathlib import Path

# Opening phrases of one-line license notices.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
# License names used in notices, keyed by SPDX identifier. Versioned licenses are listed separately with their versions.
LICENSE_NAMES = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "Zlib": ("zlib",),
    "Unlicense": ("Unlicense",),
}
VERSIONED_LICENSE_NAMES = {
    "Apache": (("Apache License",), ("2.0",)),
    "MPL": (("Mozilla Public License",), ("1.1", "2.0")),
    "GPL": (("GNU General Public License", "GNU GPL"), ("2.0", "3.0")),
    "LGPL": (("GNU Lesser General Public License", "GNU LGPL"), ("2.1", "3.0")),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL"), ("3.0",)),
    "CC0": (("Creative Commons Zero",), ("1.0",)),
    "CC-BY": (("Creative Commons Attribution",), ("3.0", "4.0")),
    "CC-BY-SA": (("Creative Commons Attribution-ShareAlike",), ("3.0", "4.0")),
    "CC-BY-ND": (("Creative Commons Attribution-NoDerivatives",), ("4.0",)),
    "CC-BY-NC": (("Creative Commons Attribution-NonCommercial",), ("3.0", "4.0")),
    "CC-BY-NC-SA": (
        ("Creative Commons Attribution-NonCommercial-ShareAlike",),
        ("3.0", "4.0"),
    ),
    "CC-BY-NC-ND": (
        ("Creative Commons Attribution-NonCommercial-NoDerivatives",),
        ("4.0",),
    ),
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def read_license_texts(directory: str | Path) -> list[tuple[str, str]]:
    """Read (identifier, text) pairs from ``<identifier>.txt`` files in a local directory, such as the SPDX list's."""
    return [
        (path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(directory).glob("*.txt"))
    ]


def known_licenses() -> list[tuple[str, str]]:
    """Return (identifier, text) pairs: short licenses in full, standard headers of long ones, and one-line notices."""
    licenses = [
        *read_license_texts(Path(__file__).parent / "license_texts"),
        (ALL_RIGHTS_RESERVED, "All rights reserved"),
    ]
    for spdx_id, names in _build_license_names().items():
        licenses.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        notice_variants = product(
            NOTICE_SUBJECTS, NOTICE_VERBS, ("", "the"), names, ("", "License")
        )
        licenses += [(spdx_id, " ".join(variant)) for variant in notice_variants]
    return licenses


def _build_license_names() -> dict[str, tuple[str, ...]]:
    names = dict(LICENSE_NAMES)
    for family, (titles, versions) in VERSIONED_LICENSE_NAMES.items():
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            name_variants = product(
                (family, *titles), ("", "v", "version"), version_variants
            )
            names[f"{family}-{version}"] = tuple(map(" ".join, name_variants))
    return names
