"""Notice templates for common licences, paired with their SPDX identifiers."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_LEGACY_CC_VERSIONS = ("2.0", "2.5", "3.0")
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_GNU_NOTICE_FORMATS = (
    "GNU {} Public License, version {}",
    "terms of the GNU {} Public License as published by the Free Software Foundation, "
    "either version {} of the License, or",
    "GNU {} Public License v{}",
)
_SPDX_TAG_LICENSES = (
    "Apache-2.0",
    "MIT",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "ISC",
    "MPL-2.0",
    "Unlicense",
    "CC0-1.0",
    *_GNU_LICENSES,
)

# Short notices, headings and tags that name a licence, plus the opening grants of licence texts and file headers.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(
        (spdx_id, notice.format(*format_args))
        for spdx_id, format_args in _GNU_LICENSES.items()
        for notice in _GNU_NOTICE_FORMATS
    ),
    *(
        (f"CC-{code}-{version}", f"{notice} {version}")
        for code, name in _CREATIVE_COMMONS.items()
        for notice in (
            f"CC {code}",
            f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')}",
        )
        for version in _LEGACY_CC_VERSIONS
    ),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_TAG_LICENSES
    ),
)
