"""Names and standard notice text for common licence families."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A family's ``names`` as used in grants, and ``sentences`` that identify it on their own."""

    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()


# Common phrases that grant a licence by name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This work is licensed under the {}.",
    "Text is available under the {}.",
    "This file is distributed under the terms of the {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Minimum context a paragraph must contain for a licence name to count as a grant.
MINIMAL_GRANT_TEMPLATES = (
    "under {}",
    "under a {}",
    "under the {}",
    "terms of the {}",
    "governed by the {}",
    "License: {}",
    "License-Identifier: {}",
)

# Licence names, SPDX identifiers and excerpts from the published licence texts.
FAMILIES = {
    "AGPL": LicenceFamily(
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "AGPL-3.0",
            "AGPLv3",
        ),
    ),
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache-2.0",
        ),
        (
            "Unless required by applicable law or agreed to in writing, software distributed "
            'under the License is distributed on an "AS IS" BASIS.',
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met.",
        ),
    ),
    "CC-BY": LicenceFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "Creative Commons Attribution 4.0 International License",
        ),
    ),
    "CC-BY-NC": LicenceFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial 4.0 International License",
        ),
    ),
    "CC-BY-ND": LicenceFamily(
        (
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
        ),
    ),
    "CC-BY-SA": LicenceFamily(
        (
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike License",
            "Creative Commons Attribution-ShareAlike 4.0 International License",
        ),
    ),
    "EPL": LicenceFamily(
        ("Eclipse Public License", "Eclipse Public License 2.0", "EPL-2.0")
    ),
    "GPL": LicenceFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 2",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv3",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted.",
        ),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
    ),
    "MIT": LicenceFamily(
        ("MIT License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files.",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "Mozilla Public License 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        ("This is free and unencumbered software released into the public domain.",),
    ),
}

# Name templates for licences outside the known families.
UNKNOWN_NAME_TEMPLATES = (
    "{} License",
    "{} Public License",
    "{} License, Version 2.0",
    "{} Public License, version 3",
    "{} Software License 1.0",
)
