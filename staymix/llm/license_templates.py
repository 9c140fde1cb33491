"""Default templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text to match and its license label. A ``phrase`` must match word for word; longer notices are fuzzy-matched."""

    name: str
    label: str
    text: str
    phrase: bool = False


def _build_phrase_templates(
    label_by_phrase: dict[str, str],
) -> tuple[LicenseTemplate, ...]:
    return tuple(
        LicenseTemplate(text, label, text, phrase=True)
        for text, label in label_by_phrase.items()
    )


# The names of the four most common license families.
BASE_PHRASES = _build_phrase_templates(
    {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
)

# Names of other licenses and of restricted variants.
FURTHER_PHRASES = _build_phrase_templates(
    {
        "gnu lesser general public license": "lgpl",
        "gnu affero general public license": "agpl",
        "gnu free documentation license": "gfdl",
        "mozilla public license": "mpl",
        "eclipse public license": "epl",
        "bsd license": "bsd",
        "creative commons attribution": "cc-by",
        "cc by nc": "cc-by-nc",
        "cc by nd": "cc-by-nd",
        "cc by sa": "cc-by-sa",
        "cc0 1 0": "cc0",
        "all rights reserved": "all-rights-reserved",
    }
)

# The opening text of each license's standard notice.
NOTICES = tuple(
    LicenseTemplate(f"{label} notice", label, text)
    for label, text in {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at",
        "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software",
    }.items()
)

TEMPLATES = BASE_PHRASES + FURTHER_PHRASES + NOTICES
