from peerpitch.cli import main

raise SystemExit(main())
