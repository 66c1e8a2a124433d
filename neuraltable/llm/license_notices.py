"""Reference texts used to train the licence classifier and verify its predictions."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence's names and standard grant texts."""

    names: tuple[str, ...]
    grants: tuple[str, ...] = ()


def _gnu_notice(work_type: str, name: str) -> str:
    return (
        f"This {work_type} is free software; you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation; either version 3 of the "
        "License, or (at your option) any later version."
    )


# Label for a reservation of rights, which often also appears at the start of other notices.
PROPRIETARY = "proprietary"

# Names, standard notices and opening grants of widely used licences. Version numbers are normalized
# to a single token, so listing one version covers them all.
FAMILIES = {
    "mit": LicenseFamily(
        ("MIT", "MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ),
    ),
    "apache": LicenseFamily(
        ("Apache", "Apache-2.0", "Apache License", "Apache Software License"),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD",
            "BSD-3-Clause",
            "BSD License",
            "3-Clause BSD License",
            "New BSD License",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "isc": LicenseFamily(
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies.",
        ),
    ),
    "mpl": LicenseFamily(
        ("MPL", "MPL-2.0", "Mozilla Public License"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "gpl": LicenseFamily(
        ("GPL", "GPL-3.0", "GNU GPL", "GNU General Public License"),
        (_gnu_notice("program", "GNU General Public License"),),
    ),
    "lgpl": LicenseFamily(
        (
            "LGPL",
            "LGPL-3.0",
            "GNU LGPL",
            "GNU Lesser General Public License",
            "GNU Library General Public License",
        ),
        (
            _gnu_notice("library", "GNU Lesser General Public License"),
            _gnu_notice("library", "GNU Library General Public License"),
        ),
    ),
    "agpl": LicenseFamily(
        ("AGPL", "AGPL-3.0", "GNU AGPL", "GNU Affero General Public License"),
        (_gnu_notice("program", "GNU Affero General Public License"),),
    ),
    "cc-by": LicenseFamily(
        (
            "CC BY 4.0",
            "CC BY License",
            "Creative Commons Attribution 4.0",
            "Creative Commons Attribution License",
        )
    ),
    "cc-by-sa": LicenseFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "Creative Commons Attribution-ShareAlike",
            "Creative Commons Attribution-Share Alike",
        )
    ),
    "cc-by-nd": LicenseFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives",
            "Creative Commons Attribution-NoDerivs",
        )
    ),
    "cc-by-nc": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 4.0",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-Non-Commercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0", "Creative Commons Zero", "Unlicense", "Public Domain"),
        (
            "This work has been dedicated to the public domain.",
            "This is free and unencumbered software released into the public domain.",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced, distributed, or transmitted in any "
            "form or by any means without the prior written permission of the publisher.",
        ),
    ),
}

# Licences outside the families above, used as training examples for ``unknown``.
OTHER_FAMILIES = (
    LicenseFamily(("AFL-3.0", "Academic Free License")),
    LicenseFamily(("Artistic-2.0", "Artistic License")),
    LicenseFamily(
        ("BSL-1.0", "Boost Software License"),
        (
            "Permission is hereby granted, free of charge, to any person or organization obtaining "
            "a copy of the software and accompanying documentation covered by this license (the "
            '"Software") to use, reproduce, display, distribute, execute, and transmit the '
            "Software",
        ),
    ),
    LicenseFamily(("CDDL", "Common Development and Distribution License")),
    LicenseFamily(("EUPL-1.2", "European Union Public License")),
    LicenseFamily(
        ("LicenseRef-Custom", "Community License", "End User License Agreement")
    ),
    LicenseFamily(("ODbL", "Open Data Commons Open Database License")),
    LicenseFamily(("OFL-1.1", "SIL Open Font License")),
    LicenseFamily(
        ("Zlib", "zlib License"),
        (
            "Permission is granted to anyone to use this software for any purpose, including "
            "commercial applications, and to alter it and redistribute it freely",
        ),
    ),
)

# Phrasings that declare a licence by name.
STATEMENTS = (
    "Licensed under the {}.",
    "Released under {}.",
    "License: {}",
    "Made available under a {} license.",
    "SPDX-License-Identifier: {}",
    "This project is licensed under the terms of the {}; see the LICENSE file for details.",
    "Distributed under the {}, version 2 or later.",
    "The content is published under the {} unless otherwise noted.",
    "Use of this source code is governed by a {} style license that can be found in the LICENSE "
    "file.",
    "This file is subject to the terms and conditions of the {}.",
    "The code is {} licensed.",
    "You may use it under the terms of {}.",
    "Text is available under the {}; additional terms may apply.",
    "This work is licensed under a {} International License.",
    "These files are covered by the {}.",
    "Copyright (c) 2020 the authors. License {}, version 3.",
    "It is free software, provided under {} without any warranty.",
)

# Conjunctions that join two names in a dual-licence statement.
CONJUNCTIONS = (" or ", " and ", " or the ", " and the ")

# Headings that declare a licence by its name alone. Used only for multi-word names.
HEADINGS = (
    "{}",
    "The {}",
    "{} Version 2, June 1991",
    "{} (see LICENSE)",
    "{} Copyright (c) 2020 the authors",
    "{} 2.0",
)

# Negative examples that mention a licence, or something with the same name, without granting it.
MENTIONS = (
    "The {} is a popular choice, and was written long ago.",
    "She read about the {} in the news.",
    "He studied at {} and worked there for years.",
    "We compare the {} with other options.",
    "Consider alternatives such as the {} instead.",
    "It is not compatible with the {}, which differs.",
    "{} researchers said so on Monday.",
    "Many people have heard of {}, but few know its history.",
    "Is it Oxford or {}, they asked.",
    "What does the {} mean?",
    '"{}" means the license of that name, as well as future versions published by its steward.',
    "Someone may combine or republish it with other works under {} at any time, if eligible.",
    "Use with the {}",
)

# Sentences that resemble a notice but don't name a licence.
HARD_NEGATIVES = (
    "Licensed under the terms of a separate license agreement.",
    "See the file LICENSE for the terms of use.",
    "A driving license is required, and the general public may apply free of charge.",
    "All seats are reserved, and human rights are the subject of this program.",
    "Version 4.0 of the software was released with its source code and documentation files.",
)

# A common notice prefix that doesn't affect the licence family.
COPYRIGHT_LINE = "Copyright (c) 2020 the authors."

# Context phrases required to confirm a licence name. "..." matches a gap of up to a few words.
CUES = (
    "licensed under ... {}",
    "released under ... {}",
    "distributed under ... {}",
    "published under ... {}",
    "available under ... {}",
    "under the terms ... {}",
    "license identifier ... {}",
)

# Weak and heading cues confirm a name only in short paragraphs; in long ones it may be a passing
# mention. Heading cues apply only to multi-word names, and ^ anchors to the start of the paragraph.
WEAK_CUES = (
    "under ... {}",
    "subject to ... {}",
    "governed by ... {}",
    "covered by ... {}",
    "license {}",
    "licensed {}",
    "{} licensed",
    "or {}",
)
HEADING_CUES = ("^ {}", "^ the {}")

# N-grams made up entirely of these words are dropped as uninformative.
STOP_WORDS = frozenset(
    "a an and any are as at be by for he in is it not of on or she so that the this to was we with "
    "you".split()
)
