import sys

from tallyseal.cli import main

sys.exit(main())
