"""Licence notice templates and synthetic training paragraphs generated from them."""

import random
import string
from collections.abc import Mapping, Sequence

UNKNOWN = "unknown"

# Names used for each licence family in notices. The first is its SPDX identifier.
_LICENCE_NAMES = {
    "MIT": ("MIT", "the MIT License", "the MIT/X11 license"),
    "Apache": (
        "Apache-2.0",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ),
    "BSD": (
        "BSD-3-Clause",
        "the BSD License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("ISC", "the ISC License"),
    "MPL": ("MPL-2.0", "the Mozilla Public License, v. 2.0"),
    "GPL": (
        "GPL-3.0",
        "the GNU General Public License, version 3",
        "the GNU General Public License v2",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "LGPL-2.1",
        "the GNU Lesser General Public License, version 3",
        "the GNU LGPL",
    ),
    "AGPL": (
        "AGPL-3.0",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
    ),
    "CC-BY": (
        "CC-BY-4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC-BY-SA-4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC-BY-ND-4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC-BY-NC-4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": ("CC0-1.0", "CC0 1.0 Universal", "the Unlicense"),
}
# Common phrases that grant a licence by name.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The content is available under {}.",
)
# Distinctive clauses from the published licence texts and standard headers.
_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {kind} Public License as published by the Free Software Foundation",
        )
        for family, kind in (
            ("GPL", "General"),
            ("LGPL", "Lesser General"),
            ("AGPL", "Affero General"),
        )
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission",
    ),
}
# Synthetic sentences that use licence vocabulary but are not notices.
_HARD_NEGATIVES = (
    "She studied at MIT before she got her driving license.",
    "The Apache helicopter was released from service under a new plan.",
    "The general public has all the rights that the law grants.",
    "All seats are reserved, and the rights of passengers are listed below.",
    "The gnu is a large antelope, and the lesser kudu a smaller one.",
    "The suspect was released under supervision.",
    "The bar is licensed to sell wine under the terms of its lease.",
    "Version 2.0 of the software is available free of charge.",
    "This work is distributed over several files in source and binary forms.",
    "The House of Commons debated funding for the creative industries.",
    "A copy was sent by CC to the international office.",
    "Ask for permission before you modify a public domain name record.",
    "The server runs Apache on BSD, and the content is available in Mozilla browsers.",
    "Doctors must be licensed under state law.",
)

TEMPLATES: Mapping[str, Sequence[str]] = {
    family: (
        *(
            grant.format(name)
            for name in _LICENCE_NAMES.get(family, ())
            for grant in _GRANT_TEMPLATES
        ),
        *(
            f"SPDX-License-Identifier: {name}"
            for name in _LICENCE_NAMES.get(family, ())[:1]
        ),
        *_CLAUSES.get(family, ()),
    )
    for family in _LICENCE_NAMES | _CLAUSES
}


def generate_labelled_paragraphs(
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    variants: int = 10,
    seed: int = 0,
) -> list[dict[str, str]]:
    """Return ``text`` and ``family`` rows: augmented templates and an equal number of negatives.

    Augmentation applies random word dropout and pads the text with filler. Negatives are augmented
    hard negatives or filler alone. Filler includes random template words, so the model learns that
    an isolated word does not indicate a notice.
    """
    rng = random.Random(seed)
    notices = [(family, text) for family, texts in templates.items() for text in texts]
    notice_words = [word for _, text in notices for word in text.split()]

    def generate_filler(max_words: int) -> list[str]:
        return [
            (
                rng.choice(notice_words)
                if i % 2 and rng.random() < 0.3
                else "".join(rng.choices(string.ascii_lowercase, k=6))
            )
            for i in range(rng.randint(0, max_words))
        ]

    def augment(text: str) -> str:
        words = text.split()
        drop_index = rng.randrange(2 * len(words)) if len(words) > 5 else None
        kept_words = [
            word
            for i, word in enumerate(words)
            if i != drop_index or not word.islower()
        ]
        return " ".join([*generate_filler(6), *kept_words, *generate_filler(6)])

    labelled = [
        (family, augment(text)) for family, text in notices for _ in range(variants)
    ]
    for _ in range(len(labelled) // 2):
        labelled += [
            (UNKNOWN, augment(rng.choice(_HARD_NEGATIVES))),
            (UNKNOWN, " ".join(generate_filler(60))),
        ]
    return [{"text": text, "family": family} for family, text in labelled]
