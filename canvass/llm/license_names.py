"""Short wordings that put a work under a license, and the texts of licenses."""

from __future__ import annotations

import itertools
from pathlib import Path

#: Names that need no version, by identifier.
NAMES = {
    "MIT": ("MIT License", "MIT Licence", "MIT/X11 License", "Expat License"),
    "ISC": ("ISC License", "ISC Licence"),
    "BSD": ("BSD License", "BSD Licence", "BSD-style License"),
    "BSD-2-Clause": ("2-clause BSD", "BSD 2-clause", "two-clause BSD", "simplified BSD"),
    "BSD-3-Clause": ("3-clause BSD", "BSD 3-clause", "three-clause BSD", "new BSD", "modified BSD",
                     "revised BSD"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL",),
    "CC0-1.0": ("CC0", "Creative Commons Zero", "Creative Commons CC0"),
    "PSF-2.0": ("Python Software Foundation License", "PSF License"),
}
#: Names with their versions.
VERSIONED = {
    "Apache": (("Apache License", "Apache Software License", "Apache"), ("1.1", "2.0")),
    "GPL": (("GNU General Public License", "GNU GPL", "GPL", "General Public License"),
            ("1.0", "2.0", "3.0")),
    "LGPL": (("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL",
              "LGPL", "Lesser General Public License"), ("2.0", "2.1", "3.0")),
    "AGPL": (("GNU Affero General Public License", "GNU AGPL", "AGPL",
              "Affero General Public License"), ("1.0", "3.0")),
    "GFDL": (("GNU Free Documentation License", "GNU FDL", "GFDL"), ("1.1", "1.2", "1.3")),
    "MPL": (("Mozilla Public License", "MPL"), ("1.0", "1.1", "2.0")),
    "EPL": (("Eclipse Public License", "EPL"), ("1.0", "2.0")),
    "EUPL": (("European Union Public Licence", "EUPL"), ("1.1", "1.2")),
    "CDDL": (("Common Development and Distribution License", "CDDL"), ("1.0", "1.1")),
    "Artistic": (("Artistic License",), ("1.0", "2.0")),
    "BSL": (("Boost Software License",), ("1.0",)),
    "OFL": (("SIL Open Font License", "Open Font License"), ("1.0", "1.1")),
    "ODbL": (("Open Database License", "ODbL"), ("1.0",)),
}
CC_PARTS = {"BY": ("Attribution",), "SA": ("ShareAlike", "Share Alike"),
            "NC": ("NonCommercial", "Non-Commercial"),
            "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works")}
CC_KINDS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
LEADS = ("under", "under the", "under a", "under an", "under the terms of the",
         "under the terms of", "under the terms and conditions of the")


def _with_version(name: str, version: str) -> list[str]:
    spoken = [version, version.removesuffix(".0")] if version.endswith(".0") else [version]
    return [pattern.format(name, v) for v in spoken for pattern in (
        "{0} {1}", "{0} v{1}", "{0}v{1}", "{0} v. {1}", "{0} version {1}", "version {1} of the {0}",
        "{0} as published by the Free Software Foundation, either version {1}",
        "{0} as published by the Free Software Foundation, version {1}",
        "{0} as published by the Free Software Foundation; either version {1} of the License")]


def license_phrases() -> dict[str, str]:
    """The identifier of the license by wording. Where one wording continues another, the longer
    one is meant."""
    names = {name: key for key, every in NAMES.items() for name in every}
    tags = {key: key for key in NAMES}
    for family, (every, versions) in VERSIONED.items():
        names |= {name: family for name in every if name != "Apache"}
        for version in versions:
            key = f"{family}-{version}"
            names |= {w: key for name in every for w in _with_version(name, version)}
            tags[key] = key
    for kind in CC_KINDS:
        long = [" ".join(("Creative Commons", *parts)) for parts in itertools.product(
            *(CC_PARTS[p] for p in kind.split("-")))]
        names |= {f"CC {kind}": f"CC-{kind}"} | {name: f"CC-{kind}/long" for name in long}
        for version in CC_VERSIONS:
            key = f"CC-{kind}-{version}"
            names |= {f"CC {kind} {version}": key} | {f"{n} {version}": f"{key}/long" for n in long}
            tags[key] = key
    phrases = {f"{lead} {name}": key for name, key in names.items() for lead in LEADS}
    phrases |= {f"SPDX-License-Identifier: {tag}": key for tag, key in tags.items()}
    # The text of this license is mostly that of GPL-3.0; only this heading is its own.
    phrases["Remote Network Interaction; Use with the GNU General Public License"] = "AGPL-3.0/text"
    return phrases


def license_texts() -> dict[str, str]:
    """Whole license texts as ``<identifier>/text``."""
    return {f"{path.stem}/text": path.read_text(encoding="utf-8")
            for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
