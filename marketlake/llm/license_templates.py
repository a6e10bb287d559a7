"""Text templates used to detect common licenses, keyed by SPDX identifier."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# License names as cited in one-line notices, and distinctive paragraphs from the published license texts.
LICENSE_TEXTS = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "LicenseRef-BSD-style": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-2.0": [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "LicenseRef-All-rights-reserved": ["All rights reserved"],
}

# Title and versions of each GNU license family.
GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}

# Title of each Creative Commons license.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def common_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    templates = dict(LICENSE_TEXTS)
    for family, (title, versions) in GNU_FAMILIES.items():
        for version in versions:
            templates[f"{family}-{float(version)}"] = [
                f"{title}, version {version}",
                f"{title} v{version}",
                f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free "
                f"Software Foundation, either version {version} of the License, or (at your option) any later version",
            ]
    for code, title in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            templates[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                f"Creative Commons {title} {version}",
            ]

    rows = [(spdx_id, text) for spdx_id, texts in templates.items() for text in texts]
    rows += [
        (spdx_id, f"License-Identifier: {spdx_id}")
        for spdx_id in templates
        if not spdx_id.startswith("LicenseRef")
    ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["license", "text"]))
