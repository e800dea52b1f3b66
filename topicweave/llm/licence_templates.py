"""Default templates for the licence scan, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """A licence identifier and one reference text to match against."""

    licence: str
    text: str


# Common phrasings of a one-line licence notice.
_NOTICE_PHRASES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
)
_LICENCE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# The first paragraph of the standard GNU file header, and the licences that use it.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {} Public License as published by the Free Software Foundation, either version {} of the"
    " License, or (at your option) any later version."
)
_GNU_LICENCES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Grant clauses and standard headers of other licences.
_PARAGRAPHS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "LicenseRef-BSD-Family": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def common_templates() -> list[LicenceTemplate]:
    """Return notices, SPDX tags and headers of widely used licences."""
    names = _LICENCE_NAMES | {
        f"CC-{terms}-4.0": [
            f"CC {terms} 4.0",
            f"a Creative Commons {name} 4.0 International License",
        ]
        for terms, name in _CREATIVE_COMMONS.items()
    }
    return [
        *(
            LicenceTemplate(licence, phrase.format(name))
            for licence in names
            for name in names[licence]
            for phrase in _NOTICE_PHRASES
        ),
        *(
            LicenceTemplate(licence, f"SPDX-License-Identifier: {licence}")
            for licence in names
        ),
        *(
            LicenceTemplate(licence, _GNU_HEADER.format(*parts))
            for licence, parts in _GNU_LICENCES.items()
        ),
        *(LicenceTemplate(licence, text) for licence, text in _PARAGRAPHS.items()),
    ]
