import sys

from docnest.cli import main

sys.exit(main())
