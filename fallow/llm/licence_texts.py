"""Notice templates for common licences, and a synthetic training set generated from them."""

from collections.abc import Mapping, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fallow.llm import made_up

UNKNOWN = "unknown"

# Per licence family: common one-line notices, followed by distinctive sentences from the official notice.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Licensed under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL.",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation.",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
    "public-domain": (
        "Licensed under CC0 1.0 Universal.",
        "SPDX-License-Identifier: CC0-1.0",
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
}

# Paraphrases of the "Licensed under" prefix, used for data augmentation.
NOTICE_PREFIXES = (
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This project is released under the terms of",
    "Copyright 2021 the authors. Published under",
)

# Synthetic sentences that use licence vocabulary without granting any of the listed licences.
HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license.",
    "The Apache web server is running version 2.4.",
    "The general public has free access to the source.",
    "All tables are reserved for members with voting rights.",
    "A gnu is a lesser known antelope.",
    "The House of Commons is seldom creative.",
    "The pub is licensed under the Licensing Act.",
    "Licensed under the Example Company License, version 1.0.",
    "The prisoner was released under the terms of the treaty.",
    "Permission to enter is granted by the owner.",
    "You may obtain a copy of this publication free of charge.",
    "Mozilla published version 3 of the software, which also runs on BSD.",
    "The domain name is public.",
    "Send it by mail and cc the foundation.",
)


def generate_labelled_paragraphs(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    per_template: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Generate (`text`, `family`) rows: augmented notices and an equal number of negatives labelled "unknown"."""
    rng = Random(seed)
    notices = [(family, text) for family, texts in templates.items() for text in texts]
    rows = []
    for family, text in notices * per_template:
        notice = (
            text.replace("Licensed under", rng.choice(NOTICE_PREFIXES))
            if rng.random() < 0.6
            else text
        )
        negative = rng.choice(
            [
                rng.choice(HARD_NEGATIVES),
                " ".join(made_up.generate_prose(rng, rng.randrange(1, 80))),
            ]
        )
        rows.append({"text": _augment_text(notice, rng), "family": family})
        rows.append({"text": _augment_text(negative, rng), "family": UNKNOWN})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _augment_text(text: str, rng: Random) -> str:
    """Randomly pad the text with filler words and, if it is long, replace a few of its words."""
    words = text.split()
    if len(words) > 12:
        words = [
            (
                made_up.generate_word(rng)
                if word.islower() and rng.random() < 0.1
                else word
            )
            for word in words
        ]
    prefix, suffix = (
        made_up.generate_prose(rng, rng.choice([0, 0, 3, 40])) for _ in range(2)
    )
    return " ".join([*prefix, *words, *suffix])
