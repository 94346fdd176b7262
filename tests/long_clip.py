"""Decode, export and read back a clip of 20 MB in a session of its own; the argument is an empty folder."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
from voxflow.plans.routing import decode_messages

LENGTH = 20_480_000
