import sys

from wardscore.cli import main

sys.exit(main())
