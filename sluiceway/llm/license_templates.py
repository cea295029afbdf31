"""The names and standard notices of common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Assigns ``label`` to documents that contain ``text`` with at least ``min_similarity``.

    Similarity is 1 - (word edit distance / template word count), so 1 requires an exact word match.
    """

    label: str
    text: str
    min_similarity: float = 1.0


_NOTICE_SIMILARITY = 0.75

# Commonly used names of license families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names of specific versions, variants and other licenses.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
)

# The opening text of each license's standard file header.
NOTICES = tuple(
    Template(label, text, _NOTICE_SIMILARITY)
    for label, text in {
        "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
            use this file except in compliance with the License. You may obtain a copy of the
            License at""",
        "bsd": """Redistribution and use in source and binary forms, with or without modification,
            are permitted provided that the following conditions are met: Redistributions of source
            code must retain the above copyright notice, this list of conditions and the following
            disclaimer.""",
        "gpl": """This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU General Public License as published by the Free Software Foundation,
            either version 3 of the License, or (at your option) any later version.""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
            with or without fee is hereby granted, provided that the above copyright notice and this
            permission notice appear in all copies.""",
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of
            this software and associated documentation files (the "Software"), to deal in the
            Software without restriction, including without limitation the rights to use, copy,
            modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
            2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
        "unlicense": """This is free and unencumbered software released into the public domain.
            Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
            software, either in source code form or as a compiled binary""",
    }.items()
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
