"""The default license notice templates matched by ``licenses``."""

import itertools
from typing import NamedTuple

# Placeholder template license that resolves to the licenses named in the text's SPDX tags.
SPDX_TAG_NAME = "SPDX-License-Identifier"


class LicenseTemplate(NamedTuple):
    """A notice for ``license``. A match must contain ``required``, which identifies the variant.

    Both texts need at least three words. Matching ignores case, punctuation, and "version" or "v"
    before a number.
    """

    license: str
    text: str
    required: str = ""


def _build_name_templates(license_id: str, *names: str) -> list[LicenseTemplate]:
    """Build templates that match a license's name and version in any sentence."""
    return [LicenseTemplate(license_id, name, name) for name in names]


def _build_short_name_templates(license_id: str, name: str) -> list[LicenseTemplate]:
    """Build templates for a one-word name, adding two context words to avoid false positives."""
    phrases = (f"{prefix} {name} License" for prefix in ("the", "a", "an", "under"))
    return _build_name_templates(
        license_id, *phrases, f"licensed under {name}", f"{name} License Copyright"
    )


def _build_gnu_templates(
    license_id: str, variant: str, version: str
) -> list[LicenseTemplate]:
    name = f"GNU {variant} Public License"
    abbreviation = license_id.partition("-")[0]
    required = (
        f"{name} as published by the Free Software Foundation, either version {version}"
    )
    header = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{required} of the License, or (at your option) any later version."
    )
    short_names = (
        f"{prefix} {abbreviation} {version}"
        for prefix in ("GNU", "the", "under", "License:")
    )
    return [
        LicenseTemplate(license_id, header, required),
        *_build_name_templates(license_id, f"{name} {version}", *short_names),
    ]


def _build_creative_commons_templates() -> list[LicenseTemplate]:
    """Build abbreviated and full-name templates for every combination of terms and version."""
    commercial_terms = [("", ""), ("-NC", "NonCommercial"), ("-NC", "Non-Commercial")]
    derivative_terms = [("", ""), ("-SA", "ShareAlike"), ("-SA", "Share Alike")]
    derivative_terms += [
        ("-ND", spelling)
        for spelling in ("NoDerivatives", "No Derivatives", "NoDerivs")
    ]
    templates = []
    for commercial, derivative, version in itertools.product(
        commercial_terms, derivative_terms, ("2.0", "2.5", "3.0", "4.0")
    ):
        license_id = f"CC-BY{commercial[0]}{derivative[0]}-{version}"
        full_name = (
            f"Creative Commons Attribution {commercial[1]} {derivative[1]} {version}"
        )
        templates += _build_name_templates(license_id, license_id, full_name)
    return list(dict.fromkeys(templates))


# SPDX identifiers, with each license's common names and the opening text of its standard notice.
LICENSE_TEMPLATES = (
    LicenseTemplate(SPDX_TAG_NAME, SPDX_TAG_NAME),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *_build_short_name_templates("MIT", "MIT"),
    *_build_short_name_templates("ISC", "ISC"),
    *_build_short_name_templates("Zlib", "zlib"),
    *_build_name_templates(
        "Apache-2.0", "Apache License 2", "Apache 2.0 License", "under Apache 2.0"
    ),
    *_build_name_templates("MPL-2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    *_build_name_templates("EPL-2.0", "Eclipse Public License 2.0"),
    *_build_name_templates("BSL-1.0", "Boost Software License"),
    *_build_name_templates(
        "BSD-2-Clause", "BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"
    ),
    *_build_name_templates(
        "BSD-3-Clause", "BSD 3-Clause", "3-Clause BSD", "New BSD License"
    ),
    *_build_name_templates(
        "CC0-1.0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"
    ),
    *_build_creative_commons_templates(),
    *_build_gnu_templates("GPL-2.0", "General", "2"),
    *_build_gnu_templates("GPL-3.0", "General", "3"),
    *_build_gnu_templates("LGPL-2.1", "Lesser General", "2.1"),
    *_build_gnu_templates("LGPL-3.0", "Lesser General", "3"),
    *_build_gnu_templates("AGPL-3.0", "Affero General", "3"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    LicenseTemplate(
        "LicenseRef-BSD-Family",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
