import sys

from touchledger.cli import main

sys.exit(main())
