import sys

from tidewater.cli import run

sys.exit(run())
