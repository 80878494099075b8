"""Licence wording as templates, by label.

``<<var>>`` stands for up to 8 words of any kind, ``<<var:N>>`` for up to N. Words between ``<<begin>>`` and
``<<end>>`` may be absent as a whole. All other words are mandatory. Case and punctuation do not count.
A template must begin with a mandatory word.
"""

MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<begin>>(including the next paragraph)<<end>> shall be
included in all copies or substantial portions of the Software.
"""
ISC_GRANT = """
Permission to use, copy, modify, <<begin>>and/or<<end>> <<begin>>and<<end>> distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<var:1>> Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. <<var:1>> Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution.
"""
BSD_NO_ENDORSEMENT = """
<<var:1>> Neither the name of <<var:12>> nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 <<begin>>(the "License"); you may not use this file except in
compliance with the License<<end>>
"""
GNU_NOTICE = """
is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
Software Foundation, <<begin>>either<<end>> version {version} of the License
"""
GNU_ONLY_NOTICE = """
is free software; you can redistribute it and/or modify it under the terms of the GNU {name} version {version}
<<begin>>only<<end>> as published by the Free Software Foundation
"""
MOZILLA_NOTICE = "subject to the terms of the Mozilla Public License, <<begin>>v.<<end>> <<begin>>version<<end>> 2.0"
CC0_NOTICE = """
To the extent possible under law, <<var:12>> waived all copyright and related or neighboring rights to
"""
UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software
"""


def gnu(name: str, version: str, issued: str) -> list[str]:
    """The two notices of a GNU licence, and the title of its full text."""
    notices = [notice.format(name=name, version=version) for notice in (GNU_NOTICE, GNU_ONLY_NOTICE)]
    return [*notices, f"licensed under the GNU {name} <<begin>>version<<end>> {version}", f"GNU {name} Version {version}, {issued}"]


TEMPLATES = {
    "mit": [MIT_GRANT, "Released under the MIT License", "Licensed under the MIT License"],
    "isc": [ISC_GRANT],
    "bsd-2-clause": [BSD_GRANT],
    "bsd-3-clause": [BSD_GRANT + BSD_NO_ENDORSEMENT],
    "apache-2.0": [APACHE_NOTICE, "Released under the Apache License <<begin>>Version<<end>> 2.0",
                   "Apache License Version 2.0, January 2004"],
    "gpl-2.0": gnu("General Public License", "2", "June 1991"),
    "gpl-3.0": gnu("General Public License", "3", "29 June 2007"),
    "lgpl-2.1": gnu("Lesser General Public License", "2.1", "February 1999"),
    "lgpl-3.0": gnu("Lesser General Public License", "3", "29 June 2007"),
    "agpl-3.0": gnu("Affero General Public License", "3", "19 November 2007"),
    "mpl-2.0": [MOZILLA_NOTICE, "Mozilla Public License Version 2.0 1. Definitions"],
    "cc0-1.0": [CC0_NOTICE, "Creative Commons Legal Code CC0 1.0 Universal"],
    "unlicense": [UNLICENSE],
    "cc-by-4.0": ["licensed under <<var:6>> CC BY 4.0", "licensed under a Creative Commons Attribution 4.0"],
    "cc-by-sa-4.0": ["licensed under <<var:6>> CC BY SA 4.0"],
    "cc-by-nc-4.0": ["licensed under <<var:6>> CC BY NC 4.0"],
    "cc-by-nd-4.0": ["licensed under <<var:6>> CC BY ND 4.0"],
}
