import sys

from threadmart.cli import main

sys.exit(main())
