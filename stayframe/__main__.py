import sys

from stayframe.cli import main

sys.exit(main())
